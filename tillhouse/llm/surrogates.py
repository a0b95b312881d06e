"""Replace PII with surrogates so that the text still reads naturally. Runs entirely in the JVM.

A single mapping table assigns a surrogate to every entity in the corpus. All mentions of an entity are therefore
replaced consistently, no two entities share a surrogate, and no surrogate is a real value from elsewhere in the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    floor,
    get,
    inline,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import entities, lookalikes
from tillhouse.llm.corpus import let
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.storage.scratch import materialize

MAX_ATTEMPTS = 40
# The text digest distinguishes rows with duplicate ids.
_ROW_KEY = ["doc_id", "digest"]
_ENTITY_KEY = ["kind", "identity"]
_SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"


def pseudonymize_pii(documents: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the surrogate ``spans`` (kind, start, length) per row.

    Spans are measured in code points, and kinds come from ``entities.PATTERNS``. The result is deterministic for a
    given key and corpus. Keep the key secret, and note that it appears in query plans and that the original
    entities are written to the shared folder.

    Texts without entities, including null texts, are unchanged. Duplicate rows each produce a result, rows with a
    null id are dropped, and other columns are not read.
    """
    if not key:
        raise ValueError("surrogates need a key")
    text = col("text").cast("string")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64(text).alias("digest"), text
    )
    mentions = texts.select(
        *_ROW_KEY,
        posexplode(entities.extract_mentions(col("text"))).alias("place", "mention"),
    )
    kind, value = col("kind"), col("value")
    mentions = mentions.select(*_ROW_KEY, "place", "mention.*")
    mentions = materialize(
        mentions.withColumn("identity", lookalikes.normalize_entity(kind, value))
    )

    mapping = assign_surrogates(mentions.select(*_ENTITY_KEY).distinct(), key)
    edit = struct(
        "place",
        "kind",
        lookalikes.format_surrogate(kind, col("surrogate"), value).alias("value"),
    )
    edits = (
        skew_join(mentions, mapping, _ENTITY_KEY)
        .groupBy(*_ROW_KEY)
        .agg(array_sort(collect_set(edit)).alias("edits"))
    )
    unchanged = struct("text", array().cast(_SPANS_TYPE).alias("spans"))
    result = when(col("edits").isNull(), unchanged).otherwise(
        let(entities.split_on_entities(col("text")), _apply_edits)
    )
    return texts.join(edits, _ROW_KEY, "left").select("doc_id", inline(array(result)))


def assign_surrogates(distinct_entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` to each distinct (``kind``, ``identity``), one-to-one within a kind.

    Each attempt derives a candidate from the key for every pending entity. A candidate is rejected if it is a real
    value or already assigned. When candidates collide, the smallest identity gets the value and the others retry.
    Given names are exempt from the real-value check because they are swapped within a fixed list.
    """
    pending = materialize(distinct_entities)
    real_values = pending.filter(col("kind") != "given_name").withColumnRenamed(
        "identity", "surrogate"
    )
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate",
            lookalikes.generate_surrogate(col("kind"), col("identity"), key, attempt),
        )
        all_values = union_by_name(
            [
                candidates,
                real_values,
                *(mapping.drop("identity") for mapping in assigned),
            ]
        )
        availability = all_values.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity"),
            bool_and(col("identity").isNotNull()).alias("free"),
        )
        assigned.append(materialize(availability.filter("free").drop("free")))
        pending = materialize(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_by_name(assigned)
    raise RuntimeError(
        f"no free surrogate is left for entities of kind {pending.first().kind}"
    )


def _apply_edits(gaps: Column) -> Column:
    """Interleave the text between entities with the row's edits, and return the new text and surrogate spans."""
    edits = col("edits")
    text = array_join(
        zip_with(gaps, edits, lambda gap, edit: concat_ws("", gap, edit["value"])), ""
    )
    segment_lengths = transform(
        edits, lambda edit, index: F.length(gaps[index]) + F.length(edit["value"])
    )

    def build_span(edit: Column, end: Column) -> Column:
        length = F.length(edit["value"])
        return struct(
            edit["kind"].alias("kind"),
            (end - length).alias("start"),
            length.alias("length"),
        )

    return struct(
        text.alias("text"),
        zip_with(edits, let(segment_lengths, _prefix_sums), build_span).alias("spans"),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a stride-doubling scan. Appending one element at a time would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)
