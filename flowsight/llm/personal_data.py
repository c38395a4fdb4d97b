"""Personal data in whole texts: strict patterns, and a boosted model for looser ones.

Strict patterns with checks (a card's Luhn digit, an address's ranges) give spans
that always count.  Loose generators propose more: e-mail addresses spelled out,
phone numbers without a country code, numbers grouped in unusual ways.  Gradient
boosted trees judge these by their format and the words around them.

The model learns from the corpus itself, from every proposal in every document:
those that a strict pattern confirms are positive, those that fail a check are
negative.  Proposals with the same features become one row that weighs as many.  For spelled-out addresses, found ones are spelled out as positive
examples, and sentences with an "at" are the negative ones.  On a part kept from
learning, a threshold per kind is calibrated so that nearly all confirmed
proposals above it are right; a kind for which none is, adds nothing.  The trees
become one SQL expression, so the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.graphs import written
from flowsight.session import table_path

KINDS = ["email", "ip", "card", "phone"]
_NAME = "A-Za-z0-9._%+-"
#: Each starts after the last match or where no match can have begun before, and never gives back
#: characters: the matches are those of the plain patterns, in linear time.
STRICT = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++ ?(?:@|\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]++"
             r"(?: ?(?:\.|\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+",
}
#: Words that announce each kind, in the 40 characters before.
CUES = {"email": "mail|contact|write to", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|payment",
        "phone": "phone|tel|call|mobile|fax"}
#: How sure the calibrated threshold must be, and the number of trees.
PRECISION, ROUNDS = 0.98, 10

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = {
    "length": "length(value)",
    "digits": "length(regexp_replace(value, '[^0-9]', ''))",
    "separators": "length(regexp_replace(value, '[0-9A-Za-z]', ''))",
    "groups": "size(split(value, '[^0-9]+'))",
    "dots": "length(value) - length(replace(value, '.', ''))",
    "plus": "if(startswith(value, '+'), 1, 0)",
    "bracket": "if(contains(value, '('), 1, 0)",
    "at": "if(contains(value, '@'), 1, 0)",
    "dot": "if(rlike(value, '[ (\\\\[]dot[ )\\\\]]'), 1, 0)",
    "joined_before": "if(rlike(before, '[0-9A-Za-z]$'), 1, 0)",
    "joined_after": "if(rlike(after, '^[0-9A-Za-z]'), 1, 0)",
    **{f"cue_{kind}": f"if(rlike(lower(before), '{cue}'), 1, 0)" for kind, cue in
       ((k, c.replace("\\", "\\\\")) for k, c in CUES.items())},
    **{f"is_{kind}": f"if(kind = '{kind}', 1, 0)" for kind in KINDS},
}


def matches(text: str, pattern: str) -> Column:
    """All matches of a pattern in column ``text``: array of start (in characters) and value."""
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    none = "cast(array() AS array<struct<start: int, value: string>>)"
    # the gaps between matches give their places; texts without a match are not split
    return F.expr(f"""
        transform(array(regexp_extract_all({text}, {quoted}, 0)), m -> if(size(m) = 0, {none},
          transform(array(split({text}, {quoted}, -1)), gaps ->
            aggregate(sequence(0, size(m) - 1), named_struct('at', 0, 'out', {none}),
              (a, i) -> named_struct('at', a.at + length(gaps[i]) + length(m[i]), 'out', array_append(a.out,
                named_struct('start', a.at + length(gaps[i]), 'value', m[i]))),
              a -> a.out))[0]))[0]""")


def _luhn(digits: str) -> str:
    return f"""aggregate(sequence(1, length({digits})), 0, (sum, i) -> sum + element_at(
        if(i % 2 = 1, array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)),
        cast(substr(reverse({digits}), i, 1) AS int) + 1)) % 10 = 0"""


def _valid(kind: str, value: str) -> str:
    """The check that a match of the strict pattern must pass."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    return {
        "email": "true",
        "ip": f"rlike({value}, '^{_OCTET}([.]{_OCTET}){{3}}$')",
        "card": f"if(length({digits}) BETWEEN 12 AND 19, {_luhn(digits)}, false)",
        "phone": f"length({digits}) BETWEEN 9 AND 15",
    }[kind]


def _spans(found: str, kind: str, condition: str) -> str:
    return f"""transform(filter({found}, x -> {condition}), x -> named_struct('start', x.start, 'rank', {KINDS.index(kind)},
        'end', x.start + length(x.value), 'kind', '{kind}', 'value', x.value))"""


def proposals(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` the sorted strict spans ``base`` and the loose proposals ``loose``.

    Adds working columns whose names start with ``_``.
    """
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    docs = docs.withColumns({f"_{k}": matches("_text", p) for k, p in STRICT.items()}
                            | {f"_loose_{k}": matches("_text", p) for k, p in LOOSE.items()})
    base = ", ".join(_spans(f"_{k}", k, _valid(k, "x.value")) for k in KINDS)
    digits = "length(regexp_replace(x.value, '[^0-9]', ''))"
    loose = ", ".join([_spans("_loose_email", "email", "true"),
                       _spans("_loose_number", "ip", r"rlike(x.value, '^[0-9]+([.][0-9]+){3}$')"),
                       _spans("_loose_number", "card", f"{digits} >= 12"),
                       _spans("_loose_number", "phone", f"{digits} BETWEEN 7 AND 15")])
    docs = docs.withColumn("base", F.expr(f"array_sort(concat({base}))"))
    return docs.withColumn("loose", F.expr(f"""transform(concat({loose}), x -> named_struct(
        'start', x.start, 'rank', x.rank, 'end', x.end, 'kind', x.kind, 'value', x.value,
        'before', substr(_text, greatest(x.start - 39, 1), least(x.start, 40)), 'after', substr(_text, x.end + 1, 1),
        'confirmed', exists(base, b -> b.kind = x.kind AND b.start = x.start AND b.end = x.end),
        'free', NOT exists(base, b -> b.start < x.end AND b.end > x.start)))"""))


def _tree_sql(node, names: list[str]) -> str:
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    split = node.split()
    return (f"if({names[split.featureIndex()]} <= {float(split.threshold())!r}, "
            f"{_tree_sql(node.leftChild(), names)}, {_tree_sql(node.rightChild(), names)})")


def judged_examples(docs: DataFrame) -> DataFrame:
    """All proposals in ``docs`` that a strict pattern or check decides, by kind, label and features, with their count ``n``.

    About a quarter of the values is ``kept`` from learning.
    """
    # proposals that are neither confirmed nor failed are written in ways the strict patterns don't know
    judged = """confirmed OR (free AND (kind IN ('ip', 'card') OR (kind = 'phone' AND startswith(value, '+'))
        OR (kind = 'email' AND rlike(value, ' at .*[.] '))))"""
    spelled = """if(x.kind = 'email' AND x.confirmed, array(x, named_struct('start', x.start, 'rank', x.rank, 'end', x.end, 'kind', x.kind,
        'value', if(x.start % 2 = 0, replace(replace(x.value, '@', ' at '), '.', ' dot '), replace(replace(x.value, '@', ' (at) '), '.', ' (dot) ')),
        'before', x.before, 'after', x.after, 'confirmed', true, 'free', false)), array(x))"""
    # an outer explode: Spark would copy the filter of an inner one, with all patterns in it, to every proposal
    return (proposals(docs.select("text")).select(F.explode_outer("loose").alias("x")).select(F.explode_outer(F.expr(spelled)).alias("x"))
            .select("x.*").where(judged)
            .selectExpr("kind", "cast(confirmed AS double) AS label", "pmod(shiftright(xxhash64(value, before), 20), 4) = 0 AS kept",
                        *[f"cast({sql} AS double) AS {name}" for name, sql in FEATURES.items()])
            .groupBy("kind", "label", "kept", *FEATURES).agg(F.count("*").alias("n")))


def learn_proposals(docs: DataFrame) -> tuple[str, dict[str, float]]:
    """Fit the trees on all judged proposals: SQL of the score, and per kind the least score that counts.

    Confirmed and failed proposals weigh the same in all.  The SQL refers to the
    features by name.  Without both of them there is nothing to learn, and no kind
    gets a threshold.
    """
    found = written(judged_examples(docs), "personal-data")
    totals = {r.label: r.n for r in found.where("NOT kept").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(totals) < 2:
        return "0.0", {}
    share = F.when(F.col("label") == 1, sum(totals.values()) / 2 / totals[1.0]).otherwise(sum(totals.values()) / 2 / totals[0.0])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found).select(
        "kind", "label", "kept", "n", (F.col("n") * share).alias("weight"), "features")
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=3, seed=1, weightCol="weight").fit(rows.where("NOT kept"))
    scored = model.transform(rows.where("kept")).select(
        "kind", "label", "n", F.round(vector_to_array("probability")[1], 2).alias("score"))
    table = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect()
    limits = {}
    for kind in KINDS:
        right = n = 0.0
        for r in sorted((r for r in table if r.kind == kind), key=lambda r: -r.score):  # at most 101 rows
            right, n = right + r.right, n + r.n
            if right >= PRECISION * n and r.score >= 0.5:
                limits[kind] = float(r.score)
    sums = " + ".join(f"{weight!r} * {_tree_sql(tree._call_java('rootNode'), list(FEATURES))}"
                      for weight, tree in zip(map(float, model.treeWeights), model.trees))
    return f"1 / (1 + exp(-2 * ({sums})))", limits


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` to the rows of ``docs`` (``doc_id``, ``text``).

    Both are arrays of start, end (in characters, end exclusive), kind and
    value, by start and kind; ``spans`` holds the strict spans and those the model
    adds beside them.  Null and empty texts have none; repeated rows are judged
    each.  Returns doc_id, text, base and spans only.
    """
    score, limits = learn_proposals(docs)
    found = proposals(docs.select("doc_id", "text"))
    added = "cast(array() AS array<struct<start: int, rank: int, end: int, kind: string, value: string>>)"
    if limits:
        features = ", ".join(f"'{name}', {sql}" for name, sql in FEATURES.items())
        for field in ("value", "before", "after", "kind"):
            features = _field(features, field)
        limit = "CASE x.kind " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in limits.items()) + " ELSE 2 END"
        names = {name: f"f.{name}" for name in FEATURES}
        for name in sorted(names, key=len, reverse=True):
            score = score.replace(f"if({name} <=", f"if({names[name]} <=")
        added = f"""transform(filter(loose, x -> x.free AND
            transform(array(named_struct({features})), f -> {score})[0] >= {limit}),
            x -> named_struct('start', x.start, 'rank', x.rank, 'end', x.end, 'kind', x.kind, 'value', x.value))"""
    return found.select("doc_id", "text", "base", F.expr(f"array_sort(concat(base, {added}))").alias("spans"))


def _field(sql: str, name: str) -> str:
    """Refer to a feature's input through the lambda variable ``x``."""
    for left in ("(", " "):
        for right in (")", ",", " "):
            sql = sql.replace(f"{left}{name}{right}", f"{left}x.{name}{right}")
    return sql


def redacted(docs: DataFrame) -> DataFrame:
    """doc_id and the text with every span replaced by its kind in brackets."""
    return find_personal_data(docs).select("doc_id", F.expr("""
        aggregate(spans, named_struct('at', 0, 'out', ''), (a, s) -> if(s.start < a.at,
            named_struct('at', greatest(a.at, s.end), 'out', a.out),
            named_struct('at', s.end, 'out', concat(a.out, substr(text, a.at + 1, s.start - a.at), '[', s.kind, ']'))),
          a -> concat(a.out, substr(coalesce(text, ''), a.at + 1)))""").alias("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts of the strict spans, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    listed = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
