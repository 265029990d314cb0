"""Date, hour and period-of-day rules, and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmesh.functions import let

PERIODS = ["MADRUGADA", "MANHA", "TARDE", "NOITE"]
UNCERTAIN = "INCERTO"

# Hour ranges and native-text fragments of each period, in precedence order.
PERIOD_RULES = [
    ("MADRUGADA", 0, 5, "MADRUGADA"),
    ("MANHA", 6, 11, "MANH"),
    ("TARDE", 12, 17, "TARDE"),
    ("NOITE", 18, 23, "NOITE"),
]

WEEKEND = "FIM_DE_SEMANA"
WORKDAY = "DIA_UTIL"

# Portuguese month names of the calendar dimension, January first.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]


def parse_day(c: Column) -> Column:
    """First ten characters as ISO year-month-day, else day/month/year; invalid dates are null."""
    # A text is only read in the form that it can have, as each failed attempt raises a costly error inside.
    return let(F.substring(c, 1, 10), lambda s: F.when(s.contains("/"), F.try_to_date(s, "d/M/yyyy")).when(
        s.contains("-"), F.try_to_date(s, "yyyy-M-d")))


def parse_occurrence_date(occurred: Column, registered: Column | None = None) -> Column:
    """Occurrence date, falling back to the registration date."""
    if registered is None:
        return parse_day(occurred)
    return F.coalesce(parse_day(occurred), parse_day(registered))


def first_hour(c: Column) -> Column:
    """First run of one or two digits as an integer."""
    return F.regexp_substr(c, F.lit(r"[0-9]{1,2}")).try_cast("int")


def day_period(hour: Column, native_text: Column) -> Column:
    """Silver period: an hour range or a native-text fragment, first rule wins."""
    pair = F.struct(hour.alias("h"), F.upper(native_text).alias("t"))
    return let(pair, lambda p: _period_of(p.h, p.t))


def _period_of(hour: Column, text: Column) -> Column:
    out = None
    for name, lo, hi, frag in PERIOD_RULES:
        cond = F.coalesce(hour.between(lo, hi), F.lit(False)) | F.coalesce(text.contains(frag), F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(UNCERTAIN))


def padded_hour(c: Column) -> Column:
    """Hour from digits only: three or five digits get a leading zero, the first two are read."""
    def pad(digits):
        return F.when(F.length(digits).isin(3, 5), F.concat(F.lit("0"), digits)).otherwise(digits)

    padded = let(F.regexp_replace(c, r"[^0-9]", ""), pad)
    return let(padded, lambda p: F.when(F.length(p) > 0, F.substring(p, 1, 2).try_cast("int")))


def refine_period(hour_int: Column, silver_period: Column) -> Column:
    """Gold period: a valid hour decides alone; otherwise the silver period stays."""
    def rule(h):
        out = None
        for name, lo, hi, _ in PERIOD_RULES:
            cond = h.between(lo, hi)
            out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
        return out

    return F.coalesce(let(hour_int, rule), silver_period)


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def day_type(d: Column) -> Column:
    """Weekend for ISO weekdays 6 and 7; every other value, null included, is a workday."""
    return F.when(iso_weekday(d).isin(6, 7), F.lit(WEEKEND)).otherwise(F.lit(WORKDAY))


def calendar_columns(df: DataFrame, date_col: str = "DATAOCORRENCIA") -> DataFrame:
    """Add ANO_OCORRENCIA, FEAT_MES, FEAT_DIA_SEMANA and FEAT_TIPO_DIA from a date column."""
    d = F.col(date_col)
    return df.withColumns({
        "ANO_OCORRENCIA": F.year(d),
        "FEAT_MES": F.month(d),
        "FEAT_DIA_SEMANA": iso_weekday(d),
        "FEAT_TIPO_DIA": day_type(d),
    })


def calendar_dimension(spark: SparkSession, start: dt.date = dt.date(2020, 1, 1),
                       end: dt.date = dt.date(2030, 12, 31)) -> DataFrame:
    """One row per day: DATA_BASE, ANO, NOME_MES_PT and CAL_TIPO_DIA (weekend or workday text)."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("DATA_BASE")
    )
    return days.select(
        "DATA_BASE",
        F.year("DATA_BASE").alias("ANO"),
        F.element_at(names, F.month("DATA_BASE")).alias("NOME_MES_PT"),
        F.when(F.dayofweek("DATA_BASE").isin(1, 7), F.lit("FIM DE SEMANA"))
        .otherwise(F.lit("DIA UTIL")).alias("CAL_TIPO_DIA"),
    )
