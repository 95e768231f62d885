"""DataFrame -> DataFrame operators. Each works on a table or a stream alike."""
