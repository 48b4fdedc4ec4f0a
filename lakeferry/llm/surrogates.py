"""Pseudonymize personal data (PII) with realistic synthetic values.

An entity's surrogate is derived from a secret key and the entity's value. It has the same kind,
format, script and gender. Candidates are checked against all other surrogates and all real values
in the corpus, and regenerated on a collision. As a result, an entity has the same surrogate in
every document, two entities never share one, and no surrogate matches a real value in the corpus.
"""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import prevent_pushdown, floor_div, zero_if_null
from lakeferry.llm import entities
from lakeferry.llm.entities import (
    MENTION,
    MENTION_OR_NAME,
    PERSON,
    SeededRandom,
    dispatch_by_kind,
)
from lakeferry.llm.steps import row_key, stored, join_results
from lakeferry.operators.skew import salted_join

# After this many collisions, treat the format as saturated and generate slightly longer surrogates.
_ATTEMPTS_PER_LENGTH = 8
_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in each row's `text` with surrogates, and add or replace `n_replaced`.

    Texts of any length are processed in full, and all other content is preserved. Null and empty
    texts are unchanged. Duplicate rows and rows with equal or null `doc_id` each get the result
    for their own text. Other columns pass through, and an empty table stays empty.
    """
    mentions = find_mentions(docs)
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEY).dropna().distinct(), key
    )
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    replacement = dispatch_by_kind(
        F.col("kind"), lambda kind: kind.write(mention, surrogate)
    )
    replacement = F.when(surrogate.isNotNull(), replacement).otherwise(mention)
    edit = F.struct("place", replacement.alias("text"))
    edits = (
        salted_join(mentions, surrogates, _ENTITY_KEY, "key", "left")
        .groupBy("key", "names_person")
        .agg(
            F.sort_array(F.collect_list(edit))["text"].alias("pieces"),
            F.count(surrogate).alias("n_replaced"),
        )
    )

    text = F.col("doc.text")
    text_parts = _apply_mention_pattern(
        F.col("names_person"), lambda pattern: F.split(text, pattern)
    )
    rewritten = F.array_join(
        F.zip_with(text_parts, "pieces", lambda a, b: F.concat_ws("", a, b)), ""
    )
    doc = (
        F.col("doc")
        .withField("text", F.when(F.col("n_replaced") > 0, rewritten).otherwise(text))
        .withField("n_replaced", zero_if_null("n_replaced"))
    )
    return join_results(docs, stored(edits)).select(doc.alias("doc")).select("doc.*")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each candidate `mention` by document `key` and `place`, with its `kind` and `value`.

    The value is null for non-entities, such as most capitalised words. A word that is part of a
    person's name anywhere in a text is treated as that entity throughout the text.
    """

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all("text", F.lit(pattern), 0)

    def build_mention(mention: Column, index: Column) -> Column:
        kind = entities.classify_mention(mention)
        return F.struct(
            mention.alias("mention"), kind.alias("kind"), index.alias("place")
        )

    persons = prevent_pushdown(F.array_distinct(extract_matches(PERSON))).alias(
        "persons"
    )
    has_person_name = F.size("persons") > 0
    text_mentions = _apply_mention_pattern(has_person_name, extract_matches)
    name_mentions = F.transform(
        F.flatten(F.transform("persons", entities.name_words)),
        lambda word: word.withField("place", F.lit(None).cast("int")),
    )
    mentions = docs.select(row_key().alias("key"), "text", persons).select(
        "key",
        has_person_name.alias("names_person"),
        F.inline(F.concat(F.transform(text_mentions, build_mention), name_mentions)),
    )
    value = dispatch_by_kind(F.col("kind"), lambda kind: kind.value(F.col("mention")))
    return stored(
        mentions.withColumn(
            "kind", F.min("kind").over(Window.partitionBy("key", "mention"))
        )
        .where(F.isnotnull("place"))
        .distinct()
        .withColumn("value", value)
    )


def assign_surrogates(distinct_entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each (`kind`, `value`) pair.

    Almost all entities keep their first candidate. The rest generate several per round and take
    the first unused one. If two entities collide, the smaller (`kind`, `value`) takes precedence.
    """
    if not key:
        raise ValueError(
            "surrogates need a secret key, or anyone could confirm a guessed value"
        )
    pending = stored(distinct_entities)
    reserved = pending.select(F.col("value").alias("surrogate"))
    candidate = _generate_surrogate()
    assigned, attempts = None, range(1)
    while True:
        candidates = (
            pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
            .withColumn("seed", prevent_pushdown(_seed(key)))
            .select(
                *_ENTITY_KEY, "attempt", prevent_pushdown(candidate).alias("surrogate")
            )
            .join(reserved, "surrogate", "left_anti")
            .groupBy(*_ENTITY_KEY)
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
        )
        resolved = candidates.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_KEY)).alias("entity")
        )
        newly_assigned = stored(resolved.select("entity.*", "surrogate"))
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        if newly_assigned.count() == pending.count():
            return assigned
        pending = stored(pending.join(newly_assigned, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(newly_assigned.select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_LENGTH)


def _apply_mention_pattern(
    has_person_name: Column, func: Callable[[str], Column]
) -> Column:
    return F.when(has_person_name, func(MENTION_OR_NAME)).otherwise(func(MENTION))


def _seed(key: str) -> Column:
    """Return a keyed hash of the entity and its attempt number."""
    secret = F.lit(sha256(key.encode()).hexdigest())
    return F.sha2(F.concat_ws("\n", secret, *_ENTITY_KEY, "attempt", secret), 256)


def _generate_surrogate() -> Column:
    rng = SeededRandom(
        F.col("seed"), floor_div(F.col("attempt"), _ATTEMPTS_PER_LENGTH).cast("int")
    )
    return dispatch_by_kind(
        F.col("kind"), lambda kind: kind.invent(F.col("value"), rng)
    )
