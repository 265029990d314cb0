def one_col(spark, values, fn, dtype="string"):
    """Apply a Column rule to a list of values, returning results in input order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.select(fn(df["v"]).alias("o"), "i").orderBy("i").collect()]
