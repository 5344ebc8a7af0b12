from itertools import accumulate

from pyspark.sql.functions import col

from gapwise.llm.arrays import prefix_scan, runs


def test_prefix_scan_and_runs_across_array_lengths(spark):
    arrays = [[value * value % 5 for value in range(length)] for length in range(35)]
    df = spark.createDataFrame([(array,) for array in arrays], "items array<int>")
    items = col("items")
    result = df.select(
        items,
        prefix_scan(items, lambda a, b: a + b),
        runs(items, lambda index: items[index] == 0),
    )
    for array, prefix_sums, actual_runs in result.collect():
        assert prefix_sums == list(accumulate(array))
        assert actual_runs == [
            array[start : start + 5] for start in range(0, len(array), 5)
        ]
