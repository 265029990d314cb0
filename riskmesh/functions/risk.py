"""Offence classification, severity labels, keyed hashes and serving labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim profile by regex search on the offence text, first match wins.
PROFILE_RULES = [
    ("VEICULO|CARGA", "MOTORISTA"),
    ("TRANSEUNTE|CELULAR|PESSOA", "PEDESTRE"),
]
DEFAULT_PROFILE = "GERAL"

# Severity weight by regex search on the offence text, first match wins.
SEVERITY_RULES = [
    ("ART.*121|LATROC", 10.0),
    ("ART.*157|ROUBO", 5.0),
    ("ART.*155|FURTO", 2.0),
]
DEFAULT_SEVERITY = 1.0

# Business activity divisions summed into each macro feature.
MACRO_DIVISIONS = {
    "MACRO_FINANCEIRO": ["64", "65", "66"],
    "MACRO_LAZER_NOTURNO": ["56", "90", "93"],
    "MACRO_VAREJO": ["45", "47"],
}

# Serving alert bands: lower bound of risk and label, highest first.
ALERT_BANDS = [(7.0, "1 - CRÍTICO"), (4.0, "2 - ALTO"), (2.0, "3 - MODERADO")]
ALERT_LOWEST = "4 - BAIXO"
QUALITY_FORECAST = "N/A (Previsão)"
QUALITY_GOOD = "ALTA PRECISÃO"
QUALITY_OVER = "FALSO POSITIVO"
QUALITY_UNDER = "FALSO NEGATIVO"
STATUS_FORECAST = "PREVISÃO"
STATUS_REAL = "HISTÓRICO REAL"


def victim_profile(offence: Column) -> Column:
    out = None
    for pattern, label in PROFILE_RULES:
        cond = F.coalesce(offence.rlike(pattern), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(DEFAULT_PROFILE))


def severity_weight(offence: Column) -> Column:
    out = None
    for pattern, weight in SEVERITY_RULES:
        cond = F.coalesce(offence.rlike(pattern), F.lit(False))
        out = F.when(cond, F.lit(weight)) if out is None else out.when(cond, F.lit(weight))
    return out.otherwise(F.lit(DEFAULT_SEVERITY))


def feature_cross(period: Column, profile: Column) -> Column:
    """period + '_' + profile; null when either side is null."""
    return F.concat(period, F.lit("_"), profile)


def keyed_hash(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 concatenation; null when any part is null."""
    return F.sha2(F.concat(*parts), 256)


def require_secret(value: str | None, name: str) -> str:
    if value is None or value == "":
        raise ValueError(f"secret '{name}' is required and was not given")
    return value


def report_hash(report_id: Column, pepper: str) -> Column:
    """Pseudonymous report id: sha256(upper(id) + pepper)."""
    return keyed_hash(F.upper(report_id), F.lit(require_secret(pepper, "pepper")))


def business_hash(cnpj: Column, pepper: str, salt: str) -> Column:
    """Pseudonymous business id: sha256(id + pepper + salt)."""
    return keyed_hash(cnpj, F.lit(require_secret(pepper, "pepper")), F.lit(require_secret(salt, "salt")))


def data_status(d: Column, forecast_year: int = 2026) -> Column:
    return F.when(F.year(d) >= forecast_year, F.lit(STATUS_FORECAST)).otherwise(F.lit(STATUS_REAL))


def impact_score(risk: Column) -> Column:
    """risk squared over ten, rounded half away from zero to two decimals."""
    return F.round(risk * risk / 10.0, 2)


def high_signal(risk: Column) -> Column:
    return F.when(risk >= 5, F.lit(1)).otherwise(F.lit(0))


def alert_level(risk: Column) -> Column:
    out = None
    for lo, label in ALERT_BANDS:
        out = F.when(risk >= lo, F.lit(label)) if out is None else out.when(risk >= lo, F.lit(label))
    return out.otherwise(F.lit(ALERT_LOWEST))


def prediction_quality(risk: Column, label: Column, d: Column, forecast_year: int = 2026) -> Column:
    return (
        F.when(F.year(d) >= forecast_year, F.lit(QUALITY_FORECAST))
        .when(F.abs(risk - label) <= 1.5, F.lit(QUALITY_GOOD))
        .when(risk - label > 1.5, F.lit(QUALITY_OVER))
        .otherwise(F.lit(QUALITY_UNDER))
    )


def scenario_label(context: Column) -> Column:
    return F.upper(F.replace(context, F.lit("_"), F.lit(" ")))
