"""National surveillance indicators: totals, weekly counts, ages, pregnancies and delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from epiledger.functions import labels
from epiledger.functions.ages import age_band, age_band_label
from epiledger.functions.labels import (
    died_of_disease,
    in_trimester,
    is_confirmed,
    is_female,
)
from epiledger.functions.rates import rounded_percentage
from epiledger.functions.weeks import week_label
from epiledger.operators.distributions import (
    compute_five_number_summary,
    count_frequencies,
)
from epiledger.operators.exploration import TYPICAL_LATENCY_RANGE


def case_fatality_rate() -> Column:
    """Return an aggregate expression: the percentage of confirmed cases who died of the disease."""
    return rounded_percentage(
        count_if(is_confirmed() & died_of_disease()), count_if(is_confirmed())
    )


def headline_figures(notifications_df: DataFrame, clinical_df: DataFrame) -> DataFrame:
    """Return one row of all-time notifications, confirmed cases, deaths and case fatality rate.

    The tables are unioned rather than joined, so this is one aggregation and supports streaming.
    """
    union_df = notifications_df.select(lit(True).alias("is_notification")).unionByName(
        clinical_df.select("classi_fin", "evolucao"), allowMissingColumns=True
    )
    return union_df.agg(
        count_if("is_notification").alias("total_notificacoes"),
        count_if(is_confirmed()).alias("total_confirmados"),
        count_if(died_of_disease()).alias("total_obitos"),
        case_fatality_rate().alias("taxa_letalidade_pct"),
    )


def count_notifications_by_year(notifications_df: DataFrame) -> DataFrame:
    """Count notifications per reported year, excluding null years."""
    known_year_df = notifications_df.filter(col("nu_ano").isNotNull())
    return known_year_df.groupBy("nu_ano").agg(count("*").alias("total_notificacoes"))


def count_by_reported_week(cases_df: DataFrame) -> DataFrame:
    """Count notified and confirmed cases by the year and onset week reported on the form."""
    return cases_df.groupBy("nu_ano", "sem_pri").agg(
        week_label(col("sem_pri")).alias("week_label"),
        count("*").alias("total_casos"),
        count_if(is_confirmed()).alias("casos_confirmados"),
    )


def age_pyramid(cases_df: DataFrame) -> DataFrame:
    """Count confirmed cases by sex and age band."""
    return (
        cases_df.filter(is_confirmed())
        .withColumn("ordem_faixa", age_band(col("idade_anos")))
        .groupBy("cs_sexo", "ordem_faixa")
        .agg(
            age_band_label(col("ordem_faixa")).alias("faixa_etaria"),
            count("*").alias("total_casos_confirmados"),
        )
    )


def mirror_pyramid(pyramid_df: DataFrame) -> DataFrame:
    """Pivot by sex to one row per age band, adding negated male counts for the left-hand bars."""

    def sum_cases(sex):
        return F.sum(
            when(col("cs_sexo") == sex, col("total_casos_confirmados")).otherwise(0)
        )

    return pyramid_df.groupBy("ordem_faixa", "faixa_etaria").agg(
        sum_cases("M").alias("masculino"),
        (-sum_cases("M")).alias("masculino_mirrored"),
        sum_cases("F").alias("feminino"),
    )


def count_pregnancies(cases_df: DataFrame) -> DataFrame:
    """Count notified and confirmed pregnant women by year and trimester (including unknown)."""
    code = col("cs_gestant")
    return (
        cases_df.filter(
            is_female() & code.isin(*labels.TRIMESTERS, labels.TRIMESTER_UNKNOWN)
        )
        .groupBy("nu_ano", "cs_gestant")
        .agg(
            in_trimester().alias("at_risk"),
            labels.lookup_label(code, labels.TRIMESTERS, default=None).alias(
                "trimester_label"
            ),
            count("*").alias("total_gestantes_notificadas"),
            count_if(is_confirmed()).alias("gestantes_confirmadas"),
        )
    )


def filter_at_risk_pregnancies(pregnancies_df: DataFrame) -> DataFrame:
    """Filter the output of ``count_pregnancies`` to the three known trimesters."""
    at_risk_df = pregnancies_df.filter("at_risk").drop("at_risk")
    return at_risk_df.withColumnRenamed("cs_gestant", "trimestre")


def compute_latency_quartiles(cases_df: DataFrame) -> DataFrame:
    """Compute quartiles of typical reporting delays per reporting municipality.

    The typical range has only 101 values, so a frequency table is exact and smaller than a sketch.
    """
    latency = datediff("dt_notificacao", "dt_sin_pri")
    in_range_df = cases_df.filter(latency.between(*TYPICAL_LATENCY_RANGE))
    counts_df = count_frequencies(in_range_df, latency, "id_municipio_not")
    summary_df = compute_five_number_summary(
        counts_df, "id_municipio_not", small_domain=True
    )
    return summary_df.drop("min_value", "max_value").withColumnRenamed(
        "value_count", "case_count"
    )
