"""Table profiling: column names, data types and non-null counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def profile_table(
    df: DataFrame, label_col: str = "subset", **subsets: Column
) -> DataFrame:
    """Return the data type, row count and non-null count per subset and column, in a single scan.

    ``subsets`` maps names to filter conditions; the default is the whole table, named ``all``.
    """
    subsets = subsets or {"all": F.lit(True)}
    fields = df.schema.fields
    subset_flags = [f"_in_{index}" for index in range(len(subsets))]
    non_null_flags = [f"_has_{index}" for index in range(len(fields))]
    flags_df = df.select(
        *subsets.values(), *(quoted_column(field.name).isNotNull() for field in fields)
    ).toDF(*subset_flags, *non_null_flags)

    def aggregate_subset(name: str, subset_flag: str) -> Column:
        counts_sql = ", ".join(
            f"count_if({subset_flag} AND {flag})" for flag in non_null_flags
        )
        return F.struct(
            F.lit(name).alias(label_col),
            F.count_if(subset_flag).alias("row_count"),
            F.expr(f"array({counts_sql})").alias("counts"),
        )

    index = F.col("index")
    return (
        flags_df.agg(
            F.array(*map(aggregate_subset, subsets, subset_flags)).alias("subsets")
        )
        .select(F.inline("subsets"))
        .select(
            label_col,
            "row_count",
            F.posexplode("counts").alias("index", "non_null_count"),
        )
        .select(
            label_col,
            F.lit([field.name for field in fields])[index].alias("column_name"),
            (index + 1).alias("column_pos"),
            F.lit([field.dataType.simpleString() for field in fields])[index].alias(
                "data_type"
            ),
            "row_count",
            "non_null_count",
        )
    )
