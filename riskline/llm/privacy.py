"""Personal data in documents, and terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities.
Terms that keep appearing beside one entity and seldom elsewhere reveal it even
after it is masked, so they are found from the whole corpus and masked too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.tables import stored

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{2,}")
FILTER_BITS = 1 << 22
CONTEXT_CHARS = 80
SPANS = "array<struct<kind: string, start: int, end: int>>"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        # Neither part holds an "@", so the next address starts after this one's, or after a stray "@".
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[Span]:
    for found in DOTTED.finditer(text):
        parts, start = found[0].split("."), found.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k:k + 4]):
                yield "ip", start, end
            start = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def protected_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card numbers and phone numbers as (kind, start, end), by start."""
    spans = list(_emails(text)) if "@" in text else []
    if DOTTED.search(text):
        spans += _addresses(text)
        for found in CARD.finditer(text):
            if len(found[0]) <= 37 and 12 <= len(digits := _digits(found[0])) <= 19 and _passes_luhn(digits):
                spans.append(("card", *found.span()))
        if "+" in text:
            spans += [("phone", *found.span()) for found in PHONE.finditer(text) if 9 <= len(_digits(found[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _terms(text: str, spans: Sequence[Span]) -> Iterator[tuple[str, int, int]]:
    """Lower-cased words of three letters or more outside the spans, with their place."""
    if spans:
        parts, done = [], 0
        for _, start, end in spans:
            parts += [text[done:start], "0" * (end - max(start, done))]
            done = max(done, end)
        text = "".join([*parts, text[done:]])
    for found in TERM.finditer(text):
        yield found[0].lower(), *found.span()


def _slot(term: str) -> int:
    return crc32(term.encode("utf-8", "surrogatepass")) % FILTER_BITS


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def _filter(terms: DataFrame) -> np.ndarray:
    """Which of 4 million hashed slots hold a term: half a megabyte, however many terms there are."""
    slots = terms.select((F.crc32(F.col("term").cast("binary")) % FILTER_BITS).cast("int").alias("slot")).distinct()
    bits = np.zeros(FILTER_BITS, dtype=bool)
    bits[slots.toArrow().to_pandas()["slot"]] = True
    return np.packbits(bits)


def _beside_entities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Terms within ``CONTEXT_CHARS`` of each entity, with hashes of the entity, the surroundings and the text.

    An empty term stands for the entity itself.
    """
    for batch in batches:
        rows = []
        for text in batch["text"].unique():
            spans = protected_spans(text)
            whole = _hash(text) if spans else 0
            for _, start, end in spans:
                lo, hi = max(0, start - CONTEXT_CHARS), end + CONTEXT_CHARS
                around = text[lo:hi]
                inner = [(k, max(s, lo) - lo, min(e, hi) - lo) for k, s, e in spans if s < hi and e > lo]
                entity, context = _hash(text[start:end].lower()), _hash(around)
                rows += [(entity, term, context, whole) for term in {"", *(t for t, _, _ in _terms(around, inner))}]
        yield pd.DataFrame(rows, columns=["entity", "term", "context", "text"])


def revealing_terms(texts: DataFrame, least_contexts: int = 3, disclosure: float = 0.9) -> DataFrame:
    """Terms of the column ``text`` that disclose a protected entity.

    A term counts if it stands near the entity in at least ``least_contexts``
    different surroundings (copies of a passage count once), and if seeing it
    tells at least the share ``disclosure`` of the entity's information:
    log(p(entity | term) / p(entity)) / log(1 / p(entity)), over different
    texts, so that copies of a document change nothing.
    """
    beside = stored(
        texts.mapInPandas(_beside_entities, "entity long, term string, context long, text long").distinct()
        .groupBy("entity", "term").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("text").alias("both"))
        .where(F.col("contexts") >= least_contexts), "terms")
    together = beside.where("term != ''").join(
        beside.where("term = ''").select("entity", F.col("both").alias("holders")), "entity")
    known = texts.sparkSession.sparkContext.broadcast(_filter(together))

    def appearances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The terms in question that each text holds."""
        wanted = np.unpackbits(known.value).tobytes()
        for batch in batches:
            seen = [(_hash(text), [term for term in set(map(str.lower, TERM.findall(text))) if wanted[_slot(term)]])
                    for text in batch["text"].unique()]
            yield pd.DataFrame([row for row in seen if row[1]], columns=["text", "terms"])

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = Counter(chain.from_iterable(batch["terms"]))
            yield pd.DataFrame({"term": list(counted), "texts": list(counted.values())})

    everywhere = (
        texts.mapInPandas(appearances, "text long, terms array<string>").dropDuplicates(["text"])
        .mapInPandas(counts, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts")))
    size = texts.select(F.xxhash64("text")).distinct().count()
    share = F.col("both") / F.col("texts")
    rarity = F.greatest(F.ln(F.lit(max(size, 2)) / F.col("holders")), F.lit(1e-9))
    return (
        together.join(everywhere, "term")
        .where((F.ln(share) + rarity) / rarity >= disclosure)
        .select("term").distinct()
    )


def find_personal_data(docs: DataFrame, carry: Sequence[str] | None = None, text_col: str = "text",
                       **options) -> DataFrame:
    """Spans of personal data and of revealing terms in every document.

    Returns ``doc`` (a struct of the ``carry`` columns, all by default),
    ``entities`` and ``terms``, two arrays of (kind, start, end) in code
    points, by start. Options are those of ``revealing_terms``. Null text has
    no spans; repeated rows are kept and treated alike.
    """
    names = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    revealing = stored(revealing_terms(rows.select("text"), **options), "terms")
    known = rows.sparkSession.sparkContext.broadcast(_filter(revealing))

    @F.pandas_udf(f"entities {SPANS}, suspects array<struct<term: string, start: int, end: int>>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(known.value).tobytes()
        anything = any(known.value)
        for texts in parts:
            found = []
            for text in texts:
                spans = protected_spans(text)
                found.append((spans, [t for t in _terms(text, spans) if wanted[_slot(t[0])]] if anything else []))
            yield pd.DataFrame(
                [([dict(zip(("kind", "start", "end"), s)) for s in spans],
                  [dict(zip(("term", "start", "end"), t)) for t in terms]) for spans, terms in found],
                columns=["entities", "suspects"])

    found = stored(rows.select("doc", find("text").alias("found")).select("doc", "found.*")
                   .withColumn("row", F.monotonically_increasing_id()), "private")
    confirmed = (
        found.select("row", F.explode("suspects").alias("s")).select("row", "s.*").join(revealing, "term")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("places"))
        .select("row", F.transform("places", lambda p: F.struct(
            F.lit("term").alias("kind"), p["start"].alias("start"), p["end"].alias("end"))).alias("terms")))
    return found.join(confirmed, "row", "left").select(
        "doc", "entities", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def mask(text: Column, spans: Column) -> Column:
    """Replace each span of a text by its kind in angle brackets; of overlapping spans the first counts."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        masked = []
        for text, places in zip(texts, found):
            parts, done = [], 0
            for place in sorted(places if text is not None else [], key=lambda p: (p["start"], -p["end"])):
                if place["start"] >= done:
                    parts += [text[done:place["start"]], f"<{place['kind']}>"]
                    done = place["end"]
            masked.append(None if text is None else "".join([*parts, text[done:]]))
        return pd.Series(masked)

    return replace(text, spans)
