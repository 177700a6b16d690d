"""Weekly time series aggregation and seasonal decomposition.

A series is a group of rows with the same ``keys`` values, one row per week (``ds`` is the Monday).
Empty ``keys`` means a single series. The study period limits each series to a few hundred rows
regardless of case volume, so window functions over a single series are safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    make_date,
    month,
    monthname,
    row_number,
    sequence,
    weekofyear,
    when,
    zeroifnull,
)

from epiledger.functions import weeks
from epiledger.functions.labels import is_confirmed
from epiledger.functions.rates import percentage, zero_if_negligible
from epiledger.functions.weeks import STUDY_YEARS
from epiledger.operators.cases import (
    RESIDENCE_COLUMN,
    join_clinical_cases,
    count_by_state,
    join_cases_with_geography,
)
from epiledger.operators.distributions import (
    QUARTILES,
    compute_boxplot_stats,
    count_frequencies,
)
from epiledger.operators.indicators import count_by_reported_week
from epiledger.sources.tables import CaseTables

WEEKS_PER_YEAR = 52
ONSET, REPORTED = "onset", "reported"


def _with_onset_week(cases: DataFrame, years: range) -> DataFrame:
    onset_date = col("dt_sin_pri")
    return cases.filter(weeks.within_years(onset_date, years)).withColumn(
        "ds", weeks.monday_of(onset_date)
    )


def _iso_week_columns() -> list[Column]:
    return [
        weeks.iso_year(col("ds")).alias("iso_year"),
        weekofyear("ds").alias("iso_week"),
    ]


def count_national_weekly_cases(
    tables: CaseTables, years: range = STUDY_YEARS
) -> DataFrame:
    """Count notified and confirmed cases by onset week (more reliable than the reported week)."""
    return (
        _with_onset_week(join_clinical_cases(tables), years)
        .groupBy("ds")
        .agg(
            *_iso_week_columns(),
            count("*").alias("total_casos"),
            count_if(is_confirmed()).alias("casos_confirmados"),
        )
    )


def count_state_weekly_cases(
    tables: CaseTables, years: range = STUDY_YEARS
) -> DataFrame:
    """Count cases by state of residence and onset week."""
    cases = _with_onset_week(join_cases_with_geography(tables), years)
    counts = count_by_state(cases, tables, ["ds"], total_casos=count("*"))
    return counts.select("sg_uf", "ds", *_iso_week_columns(), "total_casos")


def count_state_weekly_cases_with_out_of_range(
    tables: CaseTables, years: range = STUDY_YEARS
) -> DataFrame:
    """Count all cases by state and onset week, using a null ``ds`` for those outside ``years``.

    This lets a single scan of the store produce both the state ranking and the weekly series.
    """
    onset_date = col("dt_sin_pri")
    week_start = when(
        weeks.within_years(onset_date, years), weeks.monday_of(onset_date)
    )
    return count_by_state(
        join_cases_with_geography(tables).withColumn("ds", week_start),
        tables,
        ["ds"],
        total_casos=count("*"),
        casos_confirmados=count_if(is_confirmed()),
    )


def count_municipality_weekly_cases(
    tables: CaseTables, years: range = STUDY_YEARS
) -> DataFrame:
    """Count cases by municipality of residence and onset week, excluding unknown municipalities."""
    return (
        _with_onset_week(join_cases_with_geography(tables), years)
        .groupBy(col(RESIDENCE_COLUMN).alias("id_municipio"), "ds")
        .agg(count("*").alias("total_casos"))
        .join(tables.municipalities.select("id_municipio"), "id_municipio")
    )


def map_reported_weeks_to_dates(
    reported_counts: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Aggregate reported year and week counts by week start date, dropping invalid weeks."""
    year = col("nu_ano")
    reported_week = col("sem_pri")
    bare_week_cases = when(
        weeks.is_bare_week(reported_week), col("total_casos")
    ).otherwise(0)
    return (
        reported_counts.filter(year.between(years[0], years[-1]))
        .groupBy(weeks.iso_monday(year, weeks.week_number(reported_week)).alias("ds"))
        .agg(
            F.sum("total_casos").alias("total_casos"),
            F.sum("casos_confirmados").alias("casos_confirmados"),
            F.sum(bare_week_cases).alias("bare_week_casos"),
        )
        .filter(col("ds").isNotNull())
    )


@dataclass(frozen=True)
class SeriesPeriod:
    """The study ``years`` and week definition used to build the national series.

    ``weeks`` is 'onset' for the symptom onset week or 'reported' for the reported week.
    """

    years: range = STUDY_YEARS
    weeks: str = ONSET

    def __post_init__(self):
        if self.weeks not in (ONSET, REPORTED) or not self.years:
            raise ValueError(
                f"There are no '{self.weeks}' weeks of the years {self.years}."
            )

    def national_series(self, tables: CaseTables) -> DataFrame:
        """Return the national series with the same columns as ``count_national_weekly_cases``."""
        if self.weeks == ONSET:
            return count_national_weekly_cases(tables, self.years)
        weekly_counts = map_reported_weeks_to_dates(
            count_by_reported_week(join_clinical_cases(tables)), self.years
        )
        return weekly_counts.select(
            "ds", *_iso_week_columns(), "total_casos", "casos_confirmados"
        )


def ends(series: DataFrame, first_weeks: int = 10, last_weeks: int = 5) -> DataFrame:
    """Return the first and last weeks of a single series, labelled by ``series_end``."""
    head = (
        series.orderBy("ds")
        .limit(first_weeks)
        .select(lit("first").alias("series_end"), "*")
    )
    return head.union(
        series.orderBy(desc("ds")).limit(last_weeks).select(lit("last"), "*")
    )


def totals(national_series: DataFrame) -> DataFrame:
    """Return one row with the national series' date range, case totals and confirmation rate."""
    return national_series.agg(
        count("*").alias("weeks"),
        F.min("ds").alias("first_week"),
        F.max("ds").alias("last_week"),
        zeroifnull(F.sum("total_casos")).alias("total_casos"),
        zeroifnull(F.sum("casos_confirmados")).alias("casos_confirmados"),
        percentage(F.sum("casos_confirmados"), F.sum("total_casos")).alias(
            "taxa_confirmacao_pct"
        ),
    )


def pivot_weeks_by_year(
    national_series: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Pivot case counts to one row per ISO week and one column per year."""

    def sum_cases_for_year(year):
        return F.sum(when(col("iso_year") == year, col("total_casos")).otherwise(0))

    return national_series.groupBy("iso_week").agg(
        *(sum_cases_for_year(year).alias(f"y{year}") for year in years)
    )


def compute_monthly_boxplot(national_series: DataFrame) -> DataFrame:
    """Compute box plot statistics of weekly cases for each calendar month across all years."""
    counts = count_frequencies(
        national_series, col("total_casos"), month("ds").alias("month_no")
    )
    return compute_boxplot_stats(counts, "month_no").select(
        "month_no",
        monthname(make_date(lit(2000), "month_no", lit(1))).alias("month_name"),
        col("value_count").alias("week_count"),
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def fill_missing_weeks(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-count row for each missing week between a series' first and last week."""
    next_date = lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    case_count = when(col("days_on") == 0, col("total_casos")).otherwise(0)
    return (
        series.withColumn("days_to_next", coalesce(datediff(next_date, "ds"), lit(7)))
        .withColumn(
            "days_on", explode(sequence(lit(0), col("days_to_next") - 7, lit(7)))
        )
        .select(
            *keys,
            date_add("ds", "days_on").alias("ds"),
            case_count.alias("total_casos"),
        )
    )


def filter_by_min_weeks(
    series: DataFrame, keys: Sequence[str], min_weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Keep only series with at least ``min_weeks`` rows."""
    with_week_count = series.withColumn(
        "weeks", count("*").over(Window.partitionBy(*keys))
    )
    return with_week_count.filter(col("weeks") >= min_weeks).drop("weeks")


def find_short_series(
    series: DataFrame, keys: Sequence[str], min_weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Return the keys and ``weeks`` count of each series that ``filter_by_min_weeks`` excludes."""
    week_counts = series.groupBy(*keys).agg(count("ds").alias("weeks"))
    return week_counts.filter(col("weeks") < min_weeks)


def decompose(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose gap-free series into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is the centred one-year moving average, so it is null for half a year at each end.
    The seasonal component is the mean detrended value at each position in the year, centred on zero.
    Series shorter than two years get null components. All windows share one shuffle by ``keys``.
    """
    period = WEEKS_PER_YEAR
    half_period = WEEKS_PER_YEAR // 2
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("ds")
    cases = col("total_casos")
    week_no = col("week_no")
    trend = col("trend")

    def rolling_sum(weeks_back, weeks_ahead):
        preceding_sum = lag(col("through") - cases, weeks_back).over(ordered_window)
        return lead("through", weeks_ahead).over(ordered_window) - preceding_sum

    # The period is even, so average two windows offset by one week (a 2x52 moving average).
    centred_mean = (
        rolling_sum(half_period, half_period - 1)
        + rolling_sum(half_period - 1, half_period)
    ) / (2 * period)
    has_two_periods = count("*").over(series_window) >= 2 * period
    detrended_mean = avg(cases - trend).over(
        Window.partitionBy(*keys, week_no % period)
    )
    seasonal = col("departure") - avg(when(week_no < period, col("departure"))).over(
        series_window
    )
    return (
        series.withColumns(
            {
                "week_no": row_number().over(ordered_window) - 1,
                "through": F.sum(cases).over(ordered_window),
            }
        )
        .withColumn("trend", when(has_two_periods, centred_mean))
        .withColumn("departure", detrended_mean)
        .withColumn("seasonal", zero_if_negligible(seasonal))
        .withColumn("residual", zero_if_negligible(cases - trend - col("seasonal")))
        .select(*keys, "ds", "total_casos", "trend", "seasonal", "residual")
    )
