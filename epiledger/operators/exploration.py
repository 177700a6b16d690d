"""Exploratory analysis of a raw export before it is loaded.

All tables use the analysis records: deduplicated notifications with symptom onset on or after the
start of the study period. Each function aggregates to counts first, then reshapes the result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lit,
    trunc,
    when,
)

from epiledger.functions import labels
from epiledger.functions.rates import percentage
from epiledger.functions.weeks import STUDY_YEARS
from epiledger.operators import distributions
from epiledger.operators.duplicates import best_records
from epiledger.operators.grids import (
    create_categories_df,
    fill_grid,
    global_window_agg,
    rank_by,
)
from epiledger.operators.records import (
    parse_field,
    parse_fields,
    with_state_abbreviation,
)

OTHER_STATES = "Outros Estados"

# Reporting delays outside this range (in days) come from mistyped dates.
TYPICAL_LATENCY_RANGE = (0, 100)

# Maps each final classification code to its crosstab column.
CLASSIFICATION_COLUMNS = {
    0: "descartado",
    1: "confirmado",
    2: "em_investigacao",
    8: "inconclusivo",
}


def is_in_analysis_period(onset_date: Column) -> Column:
    """Check whether symptom onset is on or after the start of the study period."""
    return onset_date >= date(STUDY_YEARS[0], 1, 1)


def select_analysis_records(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Return the parsed ``fields`` of the deduplicated records in the analysis period.

    The onset date is part of the deduplication key, so filtering before the shuffle drops whole
    groups and doesn't affect which record survives.
    """
    in_period_df = raw_df.filter(is_in_analysis_period(parse_field("dt_sin_pri")))
    return best_records(in_period_df, *parse_fields(*fields)).select(*fields)


def _filter_non_null_state(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("sg_uf_not").isNotNull())


def count_duplicate_flags(records_df: DataFrame) -> DataFrame:
    """Count the remaining records per non-null value of the source system's duplicate flag."""
    flagged_df = records_df.filter(col("nduplic_n").isNotNull())
    return flagged_df.groupBy("nduplic_n").agg(count("*").alias("row_count"))


def epidemic_curve(
    records_df: DataFrame, states_df: DataFrame, top_n: int = 5, window_size: int = 3
) -> DataFrame:
    """Count monthly cases for each of the ``top_n`` reporting states and for all others combined.

    Includes a trailing moving average, which skips months in which no state reported a case.
    """
    month = trunc("dt_sin_pri", "month").alias("onset_month")
    counts_df = records_df.groupBy("sg_uf_not", month).agg(count("*").alias("cases"))
    monthly_df = with_state_abbreviation(counts_df, states_df, "onset_month")

    state = col("uf_sigla")
    rank = dense_rank().over(Window.orderBy(state.isNull(), desc("state_cases"), state))
    is_top = state.isNotNull() & (col("rank") <= top_n)
    series_df = (
        monthly_df.withColumn(
            "state_cases", F.sum("cases").over(Window.partitionBy(state))
        )
        .withColumn("rank", rank)
        .groupBy(
            when(is_top, state).otherwise(OTHER_STATES).alias("series_name"),
            when(is_top, col("rank")).otherwise(0).alias("series_order"),
            "onset_month",
        )
        .agg(F.sum("cases").alias("cases"))
    )
    trailing_window = (
        Window.partitionBy("series_order")
        .orderBy("onset_month")
        .rowsBetween(1 - window_size, 0)
    )
    return fill_grid(
        series_df, ["series_name", "series_order"], "onset_month", "cases"
    ).select(
        "onset_month",
        "series_name",
        "series_order",
        "cases",
        avg("cases").over(trailing_window).alias("smoothed"),
    )


def classification_by_state(records_df: DataFrame) -> DataFrame:
    """Cross-tabulate reporting state by final classification, ranking states by record count."""
    code = col("classi_fin")
    return (
        _filter_non_null_state(records_df)
        .groupBy("sg_uf_not")
        .agg(
            *(
                count_if(code == key).alias(name)
                for key, name in CLASSIFICATION_COLUMNS.items()
            ),
            (count("*") - count_if(code.isin(*CLASSIFICATION_COLUMNS))).alias(
                "nao_informado"
            ),
            count("*").alias("total"),
        )
        .withColumn("state_order", rank_by("total", "sg_uf_not"))
    )


def pregnancy_status(records_df: DataFrame) -> DataFrame:
    """Count women by pregnancy status, with the total needing follow-up (known trimester)."""
    code = col("cs_gestant")
    status_order = col("status_order")
    excluded_code = labels.PREGNANCY_NOT_APPLICABLE
    statuses = {
        key: label for key, label in labels.PREGNANCY.items() if key != excluded_code
    }
    unknown_code = len(statuses) + 1
    counts_df = (
        records_df.filter(labels.is_female() & ~code.eqNullSafe(excluded_code))
        .groupBy(
            when(code.isin(*statuses), code)
            .otherwise(unknown_code)
            .alias("status_order")
        )
        .agg(count("*").alias("women"))
    )
    follow_up_total = global_window_agg(
        F.sum(when(status_order.isin(*labels.TRIMESTERS), col("women")))
    )
    return (
        create_categories_df(
            records_df.sparkSession, "status_order", [*statuses, unknown_code]
        )
        .join(counts_df, "status_order", "left")
        .fillna(0)
        .select(
            status_order,
            labels.lookup_label(status_order, statuses).alias("status_label"),
            "women",
            follow_up_total.alias("follow_up_total"),
        )
    )


def missing_race(records_df: DataFrame) -> DataFrame:
    """Compute each reporting state's missing race rate, with simple and weighted national means."""
    known_race_count = count_if(col("cs_raca").isin(*labels.RACES))
    return (
        _filter_non_null_state(records_df)
        .groupBy("sg_uf_not")
        .agg(
            count("*").alias("total_rows"),
            (count("*") - known_race_count).alias("missing_rows"),
        )
        .withColumn("missing_pct", percentage(col("missing_rows"), col("total_rows")))
        .withColumn("mean_of_states_pct", global_window_agg(avg("missing_pct")))
        .withColumn(
            "weighted_pct",
            percentage(
                global_window_agg(F.sum("missing_rows")),
                global_window_agg(F.sum("total_rows")),
            ),
        )
    )


def compute_age_boxplot(records_df: DataFrame) -> DataFrame:
    """Compute age box plot statistics per reporting state, ranking states by record count."""
    age_counts_df = distributions.count_frequencies(
        _filter_non_null_state(records_df), col("idade_anos"), "sg_uf_not"
    )
    return distributions.compute_boxplot_stats(age_counts_df, "sg_uf_not").select(
        "sg_uf_not",
        rank_by("row_count", "sg_uf_not").alias("state_order"),
        col("row_count").alias("total_rows"),
        col("value_count").alias("age_count"),
        *distributions.QUARTILES,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def _count_typical_latencies(records_df: DataFrame) -> DataFrame:
    latency = col("latency_days")
    return distributions.count_frequencies(
        records_df.filter(latency.between(*TYPICAL_LATENCY_RANGE)), latency
    )


def latency_histogram(records_df: DataFrame, num_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of typical delays from symptom onset to notification."""
    return distributions.compute_histogram(
        _count_typical_latencies(records_df), num_bins
    )


def latency_density(records_df: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of typical reporting delays."""
    density_df = distributions.estimate_kernel_density(
        _count_typical_latencies(records_df), num_points
    )
    return density_df.withColumnRenamed("x", "latency_days")


def summarize_latency(records_df: DataFrame) -> DataFrame:
    """Return one row: the percentage of non-null delays in the typical range, and their median."""
    latency = col("latency_days")
    counts_df = distributions.count_frequencies(
        records_df.filter(latency.isNotNull()),
        when(latency.between(*TYPICAL_LATENCY_RANGE), latency),
        lit("all").alias("scope"),
    )
    return distributions.compute_boxplot_stats(counts_df, "scope").agg(
        percentage(F.max("value_count"), F.max("row_count")).alias(
            "latency_window_pct"
        ),
        F.max("median").alias("latency_median"),
    )
