"""Feature preparation shared by training, batch scoring and stream scoring.

A flow is usable for the model when all 76 features are finite numbers.  The
float columns count when not null, NaN or infinite; the two rate texts count
when, after trimming spaces, they are decimal text giving a finite 32-bit
float.  Preparation is expressed as SQL over the flow columns so it can be
saved inside the model as a ``SQLTransformer`` stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.labels import tunnel_label
from flowsight.functions.numbers import DECIMAL_PATTERN, NAN_TEXTS, NEG_INF_TEXTS, POS_INF_TEXTS, is_finite, rate_text_value
from flowsight.schema import FEATURES, RATE_TEXT_FEATURES

# Prefix of the prepared (float) feature columns.
PREPARED_PREFIX = "f_"
PREPARED: tuple[str, ...] = tuple(PREPARED_PREFIX + c for c in FEATURES)


def feature_value(name: str) -> Column:
    """One feature of a flow row as a 32-bit float (rate texts parsed strictly)."""
    if name in RATE_TEXT_FEATURES:
        return rate_text_value(name, "float")
    return F.col(name).cast("float")


def feature_values() -> list[Column]:
    return [feature_value(c) for c in FEATURES]


def usable_condition() -> Column:
    """True when all 76 features of a flow row are finite.

    One test over an array: 76 conditions side by side generate a method too
    large for the JVM to compile, which then runs many times slower.
    """
    return F.forall(F.array(*feature_values()), is_finite)


def assemble_features(flows: DataFrame) -> DataFrame:
    """Usable flows as (flow_id, src_ip, ts, features float[76], label int); repeats kept."""
    prepared = flows.select("flow_id", "src_ip", "ts", "label1",
                            *[v.alias(n) for v, n in zip(feature_values(), PREPARED)])
    usable = F.lit(True)
    for n in PREPARED:
        usable = usable & is_finite(n)
    return prepared.where(usable).select(
        "flow_id", "src_ip", "ts", F.array(*PREPARED).alias("features"), tunnel_label("label1").alias("label"))


def _rate_sql(name: str) -> str:
    t = f"trim({name})"
    nan = ", ".join(f"'{x}'" for x in NAN_TEXTS)
    pos = ", ".join(f"'{x}'" for x in POS_INF_TEXTS)
    neg = ", ".join(f"'{x}'" for x in NEG_INF_TEXTS)
    return (f"CASE WHEN {t} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({t} AS FLOAT) "
            f"WHEN {t} IN ({nan}) THEN CAST('NaN' AS FLOAT) "
            f"WHEN {t} IN ({pos}) THEN CAST('Infinity' AS FLOAT) "
            f"WHEN {t} IN ({neg}) THEN CAST('-Infinity' AS FLOAT) END")


def _finite_sql(expr: str) -> str:
    return f"coalesce(NOT isnan({expr}) AND abs({expr}) < CAST('Infinity' AS FLOAT), false)"


def preparation_sql() -> str:
    """SQL of the saved preparation stage: parse features to float, keep usable rows.

    Works on raw flow rows whether or not they carry labels, so a reloaded
    model scores unlabelled flows the same way.  The features are parsed behind a
    one-row generator, so neither the test nor the assembler parses them again.
    """
    values = []
    for c in FEATURES:
        expr = _rate_sql(c) if c in RATE_TEXT_FEATURES else f"CAST({c} AS FLOAT)"
        values.append(f"'{PREPARED_PREFIX}{c}', {expr}")
    inner = f"SELECT *, inline(array(named_struct({', '.join(values)}))) FROM __THIS__"
    return f"SELECT * FROM ({inner}) prepared WHERE forall(array({', '.join(PREPARED)}), x -> {_finite_sql('x')})"
