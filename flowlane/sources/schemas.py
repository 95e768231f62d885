"""Schemas of the input tables the jobs read, as Spark DDL.

Streams are opened with these instead of inferring a schema from the data, which
would list the table and read file footers once more before the stream starts.
"""

PURCHASES = "id STRING, time TIMESTAMP, item STRING, quantity INT, received TIMESTAMP"

CARS = ("Name STRING, Miles_per_Gallon DOUBLE, Cylinders BIGINT, Displacement DOUBLE, "
        "Horsepower BIGINT, Weight_in_lbs BIGINT, Acceleration DOUBLE, Year STRING, "
        "Origin STRING, received TIMESTAMP")

MESSAGES = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
            "timestamp TIMESTAMP, timestampType INT")

TEXT_LINES = "received TIMESTAMP, value STRING"

STOCK_LINES = "file_name STRING, modified TIMESTAMP, line_no INT, value STRING"

BANDS = "hometown STRING, id BIGINT, name STRING, year BIGINT"

GUITAR_PLAYERS = "band BIGINT, guitars ARRAY<BIGINT>, id BIGINT, name STRING"

EVENTS = "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE"
