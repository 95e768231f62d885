"""Physical plans: scans read only the columns a job uses, filters reach the scan,
and no Python runs per row."""

import contextlib
import io

from flowlane.plans import bands, colors, purchases


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return [line.split(":", 1)[1].strip() for line in plan.splitlines()
            if line.startswith("ReadSchema")]


def test_quantiles_read_two_columns(spark, data_root):
    plan = plan_text(purchases.item_quantity_quantiles_approx(spark, f"{data_root}/sf0.001"))
    assert read_schemas(plan) == ["struct<item:string,quantity:int>"]
    assert "EvalPython" not in plan


def test_guitar_rows_read_ids_and_arrays_only(spark, data_root):
    plan = plan_text(bands.player_guitars(spark, f"{data_root}/sf0.001"))
    assert read_schemas(plan) == ["struct<guitars:array<bigint>,id:bigint>"]


def test_color_parse_is_code_generated(spark, data_root):
    plan = plan_text(colors.color_lines_parse(spark, f"{data_root}/sf0.001"))
    assert "codegen id" in plan and "EvalPython" not in plan


def test_sliding_windows_on_tables_aggregate_before_expanding(spark, data_root):
    from flowlane.operators.windows import window_sums

    df = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    plan = plan_text(window_sums(df, "time", "quantity", "t", 86400, 3600, keys=["item"]))
    # The slide sums come first: the expansion (Generate) runs on aggregated rows.
    lines = plan.splitlines()
    generate = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert any("HashAggregate" in line for line in lines[generate + 1:generate + 6])
    assert read_schemas(plan) == ["struct<time:timestamp,item:string,quantity:int>"]


def test_late_audit_does_not_shuffle_purchases(spark, data_root):
    path = f"{data_root}/sf0.01"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Under the size of the purchases, above that of the watermarks.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plan = purchases.purchase_late_audit(spark, path)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    physical = plan.split("== Physical Plan ==")[1]
    assert "BroadcastHashJoin" in physical and "BuildRight" in physical
    assert "Exchange hashpartitioning" not in physical
