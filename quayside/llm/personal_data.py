"""Personal identifiers in text: known formats, and others learned from their contexts.

Emails, IPv4 addresses, card numbers and phone numbers in their usual formats are
found by pattern. They also serve as seeds: the words before them become context
patterns, and a graph joins each context to the identifiers seen after it. A context
counts as reliable for a kind as far as identifiers believed to be of that kind
outweigh those that can't be; one of an unknown format that looks like the kind speaks
neither for nor against it at first. An identifier is believed as far as its contexts are reliable. After a
few rounds, reliable contexts give away identifiers whose format no pattern knows.

All steps are DataFrame functions; no Python runs on the executors. Positions count
characters (code points) from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.sinks.stores import new_run_folder, write_and_reread

# A match may begin where the last one ended or where no shorter match has been cut
# off; possessive repeats keep long runs from being tried from every position.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}
KINDS = tuple(PATTERNS)

# Neighbouring words that hold a digit or an @, taken together.
_WORD = r"[^\s0-9@]*+[0-9@]\S*+"
_IDENTIFIER = rf"(?<!\S){_WORD}(?:\x20{_WORD})*+"
_CONTEXT = r"(\S++\s++\S++)\s*+$"
CONTEXT_CHARACTERS = 60


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def weigh(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 0, digit * 2).otherwise(digit)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _byte(part: Column) -> Column:
    digits = F.ltrim(part, F.lit("0"))
    return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))


# What a match must fulfil beyond its pattern.
CONDITIONS = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), _byte),
    "card": lambda found: F.when(F.length(_digits(found)).between(12, 19), _luhn(_digits(found))).otherwise(False),
    "phone": lambda found: F.length(_digits(found)).between(9, 15),
}


def _matches(text: Column, kind: str, pattern: str, tail: int) -> Column:
    """Each match with the length, and the last ``tail`` characters, of the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    return F.transform(
        found,
        lambda match, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(F.get(between, i)).alias("gap"),
            F.right(F.get(between, i), F.lit(tail)).alias("before"),
            match.alias("found"),
        ),
    )


def _placed(matches: DataFrame) -> DataFrame:
    """Adds ``start`` and ``end``: a match begins after all earlier gaps and matches of its kind."""
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))


def _seed_kind(found: Column) -> Column:
    """The known format that a string holds, null if none."""
    matches = {k: F.regexp_extract(found, p, 0) for k, p in PATTERNS.items()}
    return F.coalesce(*(F.when((m != "") & CONDITIONS[k](m), k) for k, m in matches.items()))


def _looks_like(found: Column, kind: Column) -> Column:
    """Whether a string of no known format may be of a kind."""
    # An email needs an @; the other kinds are digits and punctuation alone.
    number = found.rlike(r"^[^\p{L}@]*$") & (F.length(_digits(found)) >= 7)
    return F.when(kind == "email", found.contains("@")).otherwise(number)


def _reliable_contexts(graph: DataFrame, rounds: int, reliable: float, least_seeds: int, folder: str) -> DataFrame:
    """``context, kind, precision`` from ``graph``, a row for each ``context, value`` with the value's ``seed`` kind."""
    value = F.col("value")
    others = (F.count_if(F.coalesce(F.col("seed") != k, ~_looks_like(value, F.lit(k)))).alias(k) for k in KINDS)
    seen = graph.groupBy("context").agg(*others)
    against = F.coalesce(*(F.when(F.col("kind") == k, F.col(k)) for k in KINDS))
    unknown = graph.where("seed is null").select("context", "value")
    seeds = graph.where("seed is not null").select("context", F.col("seed").alias("kind"), F.lit(1.0).alias("belief"))
    beliefs = seeds
    for left in range(rounds, 0, -1):
        support = beliefs.groupBy("context", "kind").agg(F.sum("belief").alias("support"))
        # One more value against it than seen, so that few of them can't make a context certain.
        precision = F.col("support") / (F.col("support") + against + 1)
        contexts = support.join(seen, "context").withColumn("precision", precision)
        contexts = contexts.where((F.col("precision") >= reliable) & (F.col("support") >= least_seeds))
        contexts = write_and_reread(contexts.select("context", "kind", "precision"), f"{folder}/contexts-{left}")
        if left > 1:
            told = unknown.join(contexts, "context").where(_looks_like(value, F.col("kind"))).groupBy("value", "kind").agg(F.max("precision").alias("belief"))
            beliefs = seeds.union(unknown.join(told, "value").select("context", "kind", "belief"))
    return contexts.groupBy("context").agg(F.max_by("kind", "precision").alias("kind"))


def _learned(identifiers: DataFrame, contexts: DataFrame) -> DataFrame:
    """Identifiers of no known format after a reliable context, if they look like its kind."""
    unseen = identifiers.where("seed is null").join(contexts, "context")
    return unseen.where(_looks_like(F.col("found"), F.col("kind")))


def personal_data(
    docs: DataFrame, rounds: int = 3, reliable: float = 0.8, least_seeds: int = 5
) -> DataFrame:
    """Identifiers in every whole text of ``docs`` (``doc_id``, ``text``), a row for each document.

    Returns ``doc_id``; ``base``, the matches of known formats, and ``learned``, those
    given away by contexts, as arrays of ``start, end, kind`` in order of start. A
    context is used from ``least_seeds`` different identifiers of one kind on, if they are
    the share ``reliable`` of these and all that can't be of the kind. A null or empty text has none. Null and repeated ids
    are carried along; other columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "personal-data")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"))
    # Every kind needs a digit or an @, which most texts lack.
    hit = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    found = F.concat(*(_matches(F.col("hit"), k, p, 0) for k, p in PATTERNS.items()))
    named = _matches(F.col("hit"), "", _IDENTIFIER, CONTEXT_CHARACTERS)
    scanned = write_and_reread(
        rows.select("doc_id", "row", hit.alias("hit")).select("doc_id", "row", found.alias("base"), named.alias("named")),
        f"{folder}/matches",
    )
    base = _placed(scanned.select("row", F.inline("base"))).where(
        F.coalesce(*(F.when(F.col("kind") == k, holds(F.col("found"))) for k, holds in CONDITIONS.items()))
    )
    identifiers = _placed(scanned.select("row", F.inline("named"))).withColumn(
        "context", F.lower(F.regexp_extract("before", _CONTEXT, 1))
    )
    identifiers = identifiers.select("row", "start", "end", "found", "context", _seed_kind(F.col("found")).alias("seed"))
    identifiers = write_and_reread(identifiers.where("context <> ''"), f"{folder}/identifiers")
    graph = identifiers.groupBy("context", F.lower("found").alias("value")).agg(F.max("seed").alias("seed"))
    contexts = _reliable_contexts(write_and_reread(graph, f"{folder}/graph"), rounds, reliable, least_seeds, folder)
    learned = _learned(identifiers, contexts)
    spans = base.select("row", "start", "end", "kind", F.lit(True).alias("known")).union(
        learned.select("row", "start", "end", "kind", F.lit(False))
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    by_row = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("known"), span))).alias("base"),
        F.sort_array(F.collect_list(F.when(~F.col("known"), span))).alias("learned"),
    )
    none = F.from_json(F.lit("[]"), by_row.schema["base"].dataType)
    plain = {c: F.transform(F.coalesce(c, none), lambda s: F.struct(s["start"], s["end"], s["kind"])) for c in ("base", "learned")}
    return scanned.select("doc_id", "row").join(by_row, "row", "left").select("doc_id", *(v.alias(c) for c, v in plain.items()))


def personal_data_summary(found: DataFrame) -> DataFrame:
    """Counts of each known format, and the spans as strings of ``kind:start:end``, joined by commas.

    Learned spans carry the kind's name with ``_like`` behind it and follow known ones of the same start.
    """

    def label(span: Column, suffix: str = "") -> Column:
        return F.concat_ws(":", F.concat(span["kind"], F.lit(suffix)), span["start"], span["end"])

    def ordered(spans: str, group: int, suffix: str = "") -> Column:
        return F.transform(
            spans,
            lambda s, i: F.struct(
                s["start"].alias("start"), F.lit(group).alias("group"), i.alias("nth"), label(s, suffix).alias("label")
            ),
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    both = F.sort_array(F.concat(ordered("base", 0), ordered("learned", 1, "_like")))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(F.transform("base", lambda s: label(s)), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(both, lambda s: s["label"]), ",").alias("spans"),
    )
