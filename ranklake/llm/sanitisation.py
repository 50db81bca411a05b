"""Information-theoretic PII sanitisation, using only built-in Spark functions.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). Masking an
address is of little use if a rare name that usually co-occurs with it is left in the text. Each protected entity ``c``
is therefore masked, along with every term ``t`` that discloses nearly as much information as the entity itself:

    disclosure(c, t) = PMI(c; t) / IC(c) = 1 - ln p(c | t) / ln p(c)

``p(c)`` is the fraction of all words in the corpus that occur near ``c``, and ``p(c | t)`` is that fraction among the
occurrences of ``t``. A risky term is generalised to its stem, such as ``Kow*``, or removed if the stem also discloses
an entity. Only words in a mention's context window are paired with it, so the number of pairs grows linearly.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.llm.personal_data import (
    PII_TYPES,
    TERM_CHARACTER,
    PiiType,
    locate,
    named_entity_pii_type,
    whole_term_pattern,
)
from ranklake.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_summary,
    unwrap_document,
    join_document_results,
)
from ranklake.operators.distribution import shuffled
from ranklake.workspace import materialize, materialized

_SPAN_FIELDS = ["kind", "start", "end", "byte_start", "byte_end"]


class SanitisationPolicy(NamedTuple):
    """Configuration for protected entities and disclosure risk thresholds.

    Email addresses, IP addresses, card numbers, phone numbers and the literal ``protected_names`` are always protected.
    A term co-occurs with a mention if it is within ``context`` characters of it. A term is risky if it reaches
    ``max_disclosure`` and co-occurs with the entity in at least ``min_contexts`` distinct contexts (one by default).
    It is then sanitised in the documents that mention the entity, or in all documents if it has at least
    ``widespread_contexts`` distinct contexts. Fewer contexts do not justify corpus-wide sanitisation: any rare word
    scores highly after one chance co-occurrence, and duplicates of that passage add no evidence.
    """

    protected_names: tuple[str, ...] = ()
    max_disclosure: float = 0.95
    context: int = 80
    min_contexts: int = 1
    stem_length: int = 3
    widespread_contexts: int = 4


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, its PII ``spans`` in text order, and the ``sanitised`` text.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), and a ``replacement``. The kind
    is ``email``, ``ip``, ``card``, ``phone``, ``entity`` for a protected name, or ``term`` for a risky term outside
    those. Spans of different kinds may overlap; the replacement of a span contained in another is not applied.

    Null text has no spans and stays null, and long text is searched in full. Rows with null or duplicate ids are each
    evaluated on their own text, and every duplicate row counts in the statistics. Empty input returns no rows.
    """
    docs_with_edits = join_document_results(
        docs, _build_edits(docs, policy), F.struct("doc_id", "text")
    )
    spans = F.transform(
        "edits", lambda edit: edit.dropFields("byte_start", "byte_end", "covered")
    )
    return docs_with_edits.select(
        "doc.doc_id",
        F.coalesce(spans, F.array()).alias("spans"),
        _apply_edits().alias("sanitised"),
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return all rows and columns, with ``text`` sanitised as in :func:`find_personal_data`."""
    return unwrap_document(
        join_document_results(docs, _build_edits(docs, policy)), text=_apply_edits()
    )


def find_disclosure_risks(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each corpus-wide risky ``term`` and its ``disclosure`` score, for review.

    Terms are lowercased, and stems end in ``*``. Terms that are risky only in documents mentioning their entity
    appear in the spans of :func:`find_personal_data`.
    """
    texts = docs.select(*document_key(), "text")
    return (
        _compute_term_risks(texts, _find_entity_mentions(texts, policy), policy)
        .where(F.isnull("entity"))
        .drop("entity")
    )


def _find_entity_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    names = [name for name in policy.protected_names if name]
    # Read one extra character of context to detect whether the outermost term is truncated.
    return materialize(
        locate(
            texts,
            [*PII_TYPES, *([named_entity_pii_type(names)] if names else [])],
            policy.context + 1,
        )
    )


def _extract_terms(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{TERM_CHARACTER}+"), 0)


def _stem(term: Column | str, policy: SanitisationPolicy) -> Column:
    return F.concat(F.left(term, F.lit(policy.stem_length)), F.lit("*"))


def _compute_term_risks(
    texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each risky ``term`` or stem, its ``disclosure`` score, and its ``entity`` (null if widespread)."""
    term_and_stem = F.explode(F.array("term", _stem("term", policy)))
    word_counts = (
        texts.select(F.explode(_extract_terms("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    term_counts = word_counts.select(F.lower("word").alias("term"), "count").withColumn(
        "term", term_and_stem
    )
    term_counts = materialize(
        term_counts.groupBy("term").agg(F.sum("count").alias("occurrences"))
    )
    is_stem = F.col("term").endswith("*")
    total_words = term_counts.where(is_stem).agg(F.sum("occurrences")).first()[0] or 0

    def trim_partial_term(column: str, pattern: str) -> Column:
        return F.when(
            F.length(column) > policy.context, F.regexp_replace(column, pattern, "")
        ).otherwise(F.col(column))

    context_text = F.concat_ws(
        " ",
        trim_partial_term("before", f"^{TERM_CHARACTER}+"),
        trim_partial_term("after", rf"{TERM_CHARACTER}+\z"),
    )
    copy_counts = texts.groupBy(DOCUMENT_KEY).agg(F.count("*").alias("copies"))
    contexts = (
        mentions.join(shuffled(copy_counts), DOCUMENT_KEY)
        .groupBy(_entity_hash().alias("entity"), context_text.alias("surroundings"))
        .agg(F.sum("copies").alias("copies"))
        .select(
            "entity",
            "copies",
            F.xxhash64("surroundings").alias("context"),
            _extract_terms("surroundings").alias("words"),
        )
    )
    context_words = contexts.select(
        "entity", "copies", "context", F.explode("words").alias("word")
    )
    cooccurrences = materialize(
        context_words.withColumn("term", F.lower("word"))
        .withColumn("term", term_and_stem)
        .groupBy("entity", "term")
        .agg(
            F.sum("copies").alias("together"),
            F.count_distinct("context").alias("contexts"),
        )
    )
    entity_totals = (
        cooccurrences.where(is_stem)
        .groupBy("entity")
        .agg(F.sum("together").alias("near_entity"))
    )
    candidates = join_summary(
        cooccurrences.where(F.col("contexts") >= policy.min_contexts),
        entity_totals,
        "entity",
    )

    # A word between two mentions is counted for both, so cap the counts to keep the probabilities valid.
    prior = F.least("near_entity", F.lit(total_words)) / (total_words + 1)
    posterior = F.least("together", "occurrences") / F.col("occurrences")
    return (
        candidates.join(shuffled(term_counts), "term")
        .withColumn("disclosure", 1 - F.log(posterior) / F.log(prior))
        .where(F.col("disclosure") >= policy.max_disclosure)
        .groupBy(
            "term",
            F.when(
                F.col("contexts") < policy.widespread_contexts, F.col("entity")
            ).alias("entity"),
        )
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _entity_hash() -> Column:
    """Hash a mention, ignoring case and the formatting of card and phone numbers."""
    is_number = F.col("kind").isin("card", "phone")
    return F.xxhash64(
        "kind",
        F.when(is_number, F.regexp_replace("value", "[^0-9]", "")).otherwise(
            F.lower("value")
        ),
    )


def _find_risky_term_spans(
    texts: DataFrame, mentions: DataFrame, risks: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the spans of risky terms. Only affected documents are searched, each for just the terms it contains."""
    widespread_terms = risks.where(F.isnull("entity")).select("term")
    entity_terms = risks.where(F.isnotnull("entity")).select("term", "entity")
    doc_entities = materialize(
        mentions.select(*DOCUMENT_KEY, _entity_hash().alias("entity")).distinct()
    )

    def explode_words(docs: DataFrame, words: Column) -> DataFrame:
        return docs.select(*DOCUMENT_KEY, F.explode(words).alias("word")).withColumn(
            "term", F.lower("word")
        )

    def filter_risky_terms(
        all_terms: DataFrame, mention_doc_terms: DataFrame
    ) -> DataFrame:
        # Join on term first: a term discloses few entities, while an entity can have any number of terms and documents.
        candidates = join_summary(mention_doc_terms, entity_terms, "term").distinct()
        entity_matches = candidates.join(
            shuffled(doc_entities), [*DOCUMENT_KEY, "entity"], "left_semi"
        ).drop("entity")
        return join_summary(
            all_terms, widespread_terms, "term", "left_semi"
        ).unionByName(entity_matches)

    texts_with_mentions = join_summary(
        texts, doc_entities.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_semi"
    )
    words = _extract_terms("text")
    risky_terms = filter_risky_terms(
        explode_words(texts, words),
        explode_words(texts_with_mentions, F.array_distinct(words)),
    )
    patterns = risky_terms.groupBy(DOCUMENT_KEY).agg(
        whole_term_pattern(F.collect_set("word")).alias("revealing")
    )
    spans = locate(
        join_summary(texts, patterns, DOCUMENT_KEY),
        [PiiType("term", F.col("revealing"))],
    )

    spans = materialize(spans.withColumn("term", _stem(F.lower("value"), policy)))
    stems = spans.select(*DOCUMENT_KEY, "term")
    risky_stems = (
        filter_risky_terms(stems, stems)
        .distinct()
        .withColumn("stem_reveals", F.lit(True))
    )
    spans = join_summary(spans, risky_stems, [*DOCUMENT_KEY, "term"], "left")
    can_generalise = F.isnull("stem_reveals") & (F.length("value") > policy.stem_length)
    replacement = F.when(can_generalise, _stem("value", policy)).otherwise("")
    return spans.select(*DOCUMENT_KEY, *_SPAN_FIELDS, replacement.alias("replacement"))


@materialized
def _build_edits(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the sorted ``edits`` per document key. Each edit's ``covered`` is the maximum end byte of prior spans."""
    texts = docs.select(*document_key(), "text")
    mentions = _find_entity_mentions(texts, policy)
    masks = mentions.select(
        *DOCUMENT_KEY,
        *_SPAN_FIELDS,
        F.format_string("[%s]", F.upper("kind")).alias("replacement"),
    )
    spans = masks.union(
        _find_risky_term_spans(
            texts,
            mentions,
            materialize(_compute_term_risks(texts, mentions, policy)),
            policy,
        )
    )

    span_window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        "start", F.desc("end"), "kind"
    )
    covered_end = F.coalesce(
        F.max("byte_end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    spans = spans.withColumns(
        {"covered": covered_end, "place": F.row_number().over(span_window)}
    )
    edit = F.struct(
        "place", F.struct(*_SPAN_FIELDS, "replacement", "covered").alias("edit")
    )
    return (
        spans.where((F.col("kind") != "term") | (F.col("byte_end") > F.col("covered")))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(edit))["edit"].alias("edits"))
    )


def _apply_edits() -> Column:
    """Apply ``edits`` to ``doc.text``. The text is sliced as binary so that seeking to an offset needs no scan."""

    def apply_to_bytes(data: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            unchanged = F.substring(
                data, edit["covered"] + 1, edit["byte_start"] - edit["covered"]
            ).cast("string")
            return F.when(
                edit["byte_end"] > edit["covered"],
                F.concat(unchanged, edit["replacement"]),
            )

        tail = F.substring(
            data, F.array_max("edits.byte_end") + 1, F.length(data)
        ).cast("string")
        return F.concat(F.array_join(F.transform("edits", build_segment), ""), tail)

    text = F.col("doc.text")
    return F.when(F.isnull("edits"), text).otherwise(
        F.transform(F.array(text.cast("binary")), apply_to_bytes)[0]
    )
