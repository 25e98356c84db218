"""Personal data in whole texts, with DataFrame functions only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Wider patterns propose further spans: phone numbers without a plus sign, other
separators, words or brackets for the signs of addresses. What cannot be of its
kind by check digit, number range or length is no proposal. Boosted trees score
the rest by format and context. Their examples are confirmed spans of a bounded
sample, rewritten into such forms, against dates, amounts and other plain
numbers in the same places. A threshold per kind, set on held-back examples,
selects the spans to redact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.llm.boosting import Trees, fit_trees

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the patterns: same matches, linear time and flat stacks on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++"
             r"(?:(?:\.| \. | ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}+(?:(?:\.| \. | ?[\[(](?:\.|dot)[\])] ?)[0-9]{1,3}+){3}+(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[\x20._/-]?+[0-9]){11,}+",
    "phone": r"(?<![0-9A-Za-z+])(?:\+|00)?\(?[0-9][\x20()./0-9-]{5,}[0-9](?![0-9A-Za-z])",
}
# A text without this sign has no match: looking for it is cheaper than the pattern.
SIGNS = {"email": "@", "phone": "+"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT = 16
HINTS = r"(?i)(?:tel|phone|call|fax|mobil|card|visa|master|mail|contact)"
FEATURES = ("kind", "digits", "size", "breaks", "first", "plus", "brackets", "hint", "open", "closed", "head", "tail")

SAMPLE_DOCS = 20_000
# Confirmed spans of one document that examples are made of.
DOC_SPANS = 20
LEAST_PRECISION = 0.95
LEAST_PROPOSALS = 40
# Threshold below every margin.
ANY = -1e6

SPAN = "array<struct<start:int,end:int,value:string>>"
# Spans that are looked through together, and code points of the pieces that contexts are read from.
BLOCK, PIECE = 128, 2048


def given(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks_of(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    return given(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(all_), F.lit(1)) - 1) / BLOCK).cast("int")),
        lambda n: F.slice(all_, n * BLOCK + 1, F.lit(BLOCK))))


def located(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: start and end in code points, and value.

    Places are added up within blocks of matches and then over the blocks, so
    that no long list is copied for every match.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    none = F.array().cast(SPAN)
    parts = F.transform(blocks_of(pieces), lambda block: F.aggregate(
        block, F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
    found = F.flatten(F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
                                  join, lambda state: state["spans"]))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["value"].isNotNull())).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(number), ""),
                          lambda d, i: F.when(i % 2 == 0, d).otherwise(F.translate(d, "0123456789", "0246813579")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d == "", 0).otherwise(F.ascii(d) - 48)) % 10 == 0


def confirmed(kind: str, value: Column) -> Column:
    """The checks on a strict match."""
    size = F.length(digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
            "card": F.when(size.between(12, 19), luhn(digits(value))).otherwise(False),
            "phone": size.between(9, 15)}[kind]


def possible(kind: str, value: Column) -> Column:
    """Whether a proposal can be of its kind at all."""
    return {"email": value.rlike("[A-Za-z]{2,}$"), "ip": confirmed("ip", F.regexp_replace(value, "[^0-9]+", ".")),
            "card": confirmed("card", value), "phone": F.length(digits(value)).between(7, 15)}[kind]


def rewritten(kind: Column, value: Column) -> Column:
    """Other ways to write a confirmed span."""
    user, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    local = F.regexp_replace(value, r"^\+[0-9]+[\x20.-]*", "")
    groups = F.regexp_replace(F.regexp_replace(local, "^[^0-9]+", ""), "[^0-9]+", "-")

    def parted(text: Column, sign: str, other: str) -> Column:
        return F.replace(text, F.lit(sign), F.lit(other))

    fours = F.regexp_replace(digits(value), "([0-9]{4})(?=[0-9])", "$1.")
    forms = {
        "email": [F.concat(user, F.lit(" [at] "), parted(host, ".", " [dot] ")), F.concat(user, F.lit("(at)"), host),
                  F.concat(user, F.lit(" @ "), host)],
        "ip": [parted(value, ".", sign) for sign in ("[.]", " . ", "[dot]", " (dot) ")],
        "card": [fours, parted(fours, ".", "/"), parted(fours, ".", "_")],
        "phone": [local, F.substring(value, 2, 99), F.concat(F.lit("00"), F.substring(value, 2, 99)), groups,
                  parted(groups, "-", "."), parted(groups, "-", " "), parted(groups, "-", "/"),
                  F.concat(F.lit("Tel. "), digits(local))],
    }
    return F.get(F.array(*[F.array(*forms[k]) for k in KINDS]), kind)


def plain_numbers(value: Column) -> Column:
    """Dates, years, amounts, decimals and numerals made of the digits of a span: never personal data."""
    d = F.rpad(digits(value), 12, "4071938256")
    year, day = F.concat(F.lit("20"), F.substring(d, 3, 2)), F.concat(F.lit("1"), F.substring(d, 6, 1))
    month = F.concat(F.lit("0"), F.translate(F.substring(d, 5, 1), "0", "7"))
    return F.array(
        F.concat_ws("-", year, month, day), F.concat_ws("/", day, month, year), F.concat_ws(".", day, month, year),
        F.concat(F.concat_ws("-", year, month, day), F.lit(" "), day), F.concat_ws("-", F.concat(F.lit("19"), F.substring(d, 7, 2)), year),
        F.concat_ws(".", F.substring(d, 1, 1), F.substring(d, 2, 3), F.substring(d, 5, 3)), F.concat_ws(" ", F.substring(d, 1, 2), F.substring(d, 3, 3), F.substring(d, 6, 3)), F.concat(F.lit("0."), digits(value)),
        F.concat_ws(".", F.substring(d, 1, 2), F.substring(d, 3, 7)), F.substring(d, 1, 8), d[1:10])


def _spans(text: Column, patterns: dict[str, str], keep) -> Column:
    """Matches of all kinds with their place in ``KINDS``, in the order of start and kind."""
    def of_kind(kind: str, pattern: str) -> Column:
        place = F.lit(KINDS.index(kind)).alias("kind")
        spans = located(text, pattern)
        if patterns is STRICT and kind in SIGNS:
            spans = F.when(text.contains(SIGNS[kind]), spans).otherwise(F.array().cast(SPAN))
        return F.transform(F.filter(spans, lambda s: keep(kind, s["value"])),
                           lambda s: F.struct(s["start"].alias("start"), place, s["end"].alias("end"), s["value"].alias("value")))

    parts = [of_kind(kind, pattern) for kind, pattern in patterns.items()]
    return F.array_sort(F.concat(*parts))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _ranges(spans: Column) -> Column:
    """Sorted spans in blocks, each with the range that it covers."""
    return F.transform(blocks_of(spans), lambda block: F.struct(
        F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"),
        block.alias("spans")))


def _meets(span: Column, ranges: Column, also=lambda other: F.lit(True)) -> Column:
    """Whether ``span`` overlaps a span of ``ranges`` for which ``also`` holds."""
    return F.exists(ranges, lambda r: F.when(_overlaps(span, r), F.exists(
        r["spans"], lambda other: _overlaps(span, other) & also(other))).otherwise(False))


def _described(pieces: Column, span: Column, base: Column) -> Column:
    """A proposal with its features and whether it overlaps a strict match.

    ``pieces`` are the text's pieces of ``PIECE`` code points, ``base`` the ranges of strict matches.
    """
    def piece(at: Column) -> Column:
        return F.coalesce(F.get(pieces, F.floor(at / PIECE).cast("int")), F.lit(""))

    value, number = span["value"], digits(span["value"])
    begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
    near = F.when(F.floor(begin / PIECE) == F.floor(span["start"] / PIECE), piece(begin)).otherwise(
        F.concat(piece(begin), piece(span["start"])))
    before = F.substring(near, begin % PIECE + 1, span["start"] - begin)
    after = F.substring(piece(span["end"]), span["end"] % PIECE + 1, F.lit(1))
    numbers = {
        "kind": span["kind"], "digits": F.length(number), "size": F.length(value),
        "breaks": F.length(value) - F.length(F.regexp_replace(value, r"[\x20./()-]", "")),
        "first": F.ascii(number) - 48, "plus": value.startswith("+").cast("int"),
        "brackets": value.contains("(").cast("int"), "hint": before.rlike(HINTS).cast("int"),
        "open": before.rlike(r"(?:^|[\s,;:(])$").cast("int"), "closed": (after.rlike(r"[\s,;:.)]") | (after == "")).cast("int"),
        "head": F.length(F.regexp_extract(value, "[0-9]+", 0)), "tail": F.length(F.regexp_extract(value, "([0-9]+)[^0-9]*$", 1)),
    }
    taken = _meets(span, base)
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
                    taken.alias("taken"),
                    F.struct(*[numbers[f].cast("double").alias(f) for f in FEATURES]).alias("x"))


def proposals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_base``, the confirmed strict matches, and ``_wide``, the proposals."""
    whole = tx.whole(text)
    found = docs.withColumn("_base", _spans(whole, STRICT, confirmed)).withColumn(
        "_found", _spans(whole, WIDE, possible))
    around = F.struct(F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)).alias("pieces"), _ranges(F.col("_base")).alias("base"))
    described = F.when(F.size("_found") > 0, given(F.struct(around.alias("around"), F.col("_found").alias("found")), lambda g: F.transform(
        g["found"], lambda s: _described(g["around"]["pieces"], s, g["around"]["base"])))).otherwise(F.array())
    return found.withColumn("_wide", described).drop("_found")


@dataclass
class ProposalModel:
    trees: Trees
    thresholds: dict[int, float]


def examples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Features of proposals in rewritten spans (``good`` is 1) and in plain numbers (0), each in
    the surroundings of a confirmed span."""
    whole = tx.whole(text)
    spans = docs.select(whole.alias("_text"), F.explode(F.slice(_spans(whole, STRICT, confirmed), 1, DOC_SPANS)).alias("s"))
    begin = F.greatest(F.col("s.start") - CONTEXT, F.lit(0))
    made = F.concat(F.transform(rewritten(F.col("s.kind"), F.col("s.value")), lambda v: F.struct(v.alias("value"), F.lit(1).alias("good"))),
                    F.transform(plain_numbers(F.col("s.value")), lambda v: F.struct(v.alias("value"), F.lit(0).alias("good"))))
    placed = (spans.select("s.kind", F.substring("_text", begin + 1, F.col("s.start") - begin).alias("before"),
                           F.substring("_text", F.col("s.end") + 1, F.lit(CONTEXT)).alias("after"), F.explode(made).alias("m"))
              .select("kind", "m.good", F.length("before").alias("start"), (F.length("before") + F.length("m.value")).alias("end"),
                      F.concat("before", "m.value", "after").alias("text")))
    return (proposals(placed).select("kind", "good", "start", "end", F.explode("_wide").alias("w"))
            .where("w.start < end AND start < w.end AND (good = 0 OR w.kind = kind)").select("good", "w.x.*"))


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_DOCS) -> ProposalModel | None:
    """Fit on examples made of about ``rows`` documents, a fifth of them held back.

    A kind gets the lowest threshold above which 95 % of its held-back examples
    are personal data, or none if no threshold does that. A kind that no plain
    number looks like (addresses) takes all its proposals. Too few examples, or
    examples of one sort only, give no model.
    """
    seen = examples(tx.bounded_sample(docs.select(key, text), key, rows), text).collect()
    table = np.array(sorted(map(tuple, seen)), np.float64).reshape(-1, len(FEATURES) + 1)
    y, x = table[:, 0], np.nan_to_num(table[:, 1:], nan=-1)
    if len(y) < LEAST_PROPOSALS or len(np.unique(y)) < 2:
        return None
    back = np.arange(len(y)) % 5 == 0
    trees = fit_trees(x[~back], y[~back], trees=15)
    margin, thresholds = trees.margin(x[back]), {}
    for kind in np.unique(x[:, 0]).astype(int).tolist():
        mine = x[back][:, 0] == kind
        if y[x[:, 0] == kind].all():
            thresholds[kind] = ANY
            continue
        order = np.argsort(-margin[mine])
        precise = np.flatnonzero(np.cumsum(y[back][mine][order]) / np.arange(1, mine.sum() + 1) >= LEAST_PRECISION)
        if len(precise):
            thresholds[kind] = float(margin[mine][order][precise[-1]])
    return ProposalModel(trees, thresholds)


def tree_sql(trees: Trees, row: str) -> str:
    """The margin of the trees as an SQL expression over the fields of ``row``."""
    inner = trees.feature.shape[1]

    def node(t: int, i: int) -> str:
        if i >= inner:
            return f"{trees.value[t, i - inner]:.6f}D"
        if not np.isfinite(trees.threshold[t, i]):
            return node(t, 2 * i + 1)
        return (f"IF({row}.{FEATURES[trees.feature[t, i]]} > {trees.threshold[t, i]:.6f}D, "
                f"{node(t, 2 * i + 2)}, {node(t, 2 * i + 1)})")

    return " + ".join([f"{trees.start:.6f}D", *(node(t, 0) for t in range(len(trees.value)))])


def find(docs: DataFrame, model: ProposalModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of start, kind, end, in that order.

    ``spans`` holds the base spans and the selected proposals that overlap none
    of them; of overlapping proposals the first stays. Null reads as empty.
    """
    plain = "named_struct('start', s.start, 'kind', s.kind, 'end', s.end)"
    out = proposals(docs, text).withColumn("base", F.expr(f"transform(_base, s -> {plain})"))
    if model is None or not model.thresholds:
        return out.withColumn("spans", F.col("base")).drop("_base", "_wide")
    least = "CASE s.kind " + " ".join(f"WHEN {k} THEN {v:.6f}D" for k, v in model.thresholds.items()) + " END"

    def first_ones(new: Column) -> Column:
        """Those that no earlier one overlaps."""
        return given(F.struct(new.alias("new"), _ranges(new).alias("ranges")), lambda g: F.filter(g["new"], lambda s: ~_meets(
            s, g["ranges"], lambda b: (b["start"] < s["start"]) | ((b["start"] == s["start"]) & (b["kind"] < s["kind"])))))

    return (out
            .withColumn("_new", F.expr(f"transform(filter(_wide, s -> NOT s.taken AND {tree_sql(model.trees, 's.x')} >= {least}), "
                                       f"s -> {plain})"))
            .withColumn("_new", F.when(F.size("_new") > 1, first_ones(F.col("_new"))).otherwise(F.col("_new")))
            .withColumn("spans", F.array_sort(F.concat("base", "_new"))).drop("_base", "_wide", "_new"))


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: ProposalModel | None, text: str = "text") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets."""
    found = find(docs, model, text)
    names = F.array(*map(F.lit, KINDS))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), F.get(names, span["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    whole = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn(text, whole).select(*docs.columns)
