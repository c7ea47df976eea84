"""Propose new taxonomy terms that appear in the same contexts as known skills.

Every pattern match is first masked with a placeholder token. A word's context is the two words
before it ("experience with", "<skill> and"), and each context is scored by how often a known skill
follows it. Any other term that recurs in high-scoring contexts, at more than one company, is
probably a skill too.
"""

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns, matches, once, regex_replace
from hiretide.functions.text import lowercase_chars, words
from hiretide.operators.grouping import join_group_aggregates
from hiretide.operators.labels import tag_descriptions
from hiretide.operators.staging import DESCRIPTION_COLUMN
from hiretide.sources.scratch import materialize

MIN_MENTIONS = 5
MIN_SCORE = 0.4
# Propose a bigram when the same next word follows at least this share of a word's mentions.
FIXED_PHRASE_SHARE = 0.9

# Descriptions are lower-cased first, so no real word can equal the placeholder.
_KNOWN_SKILL_TOKEN = "SKILL"


def discover_skills(payloads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per proposed `term`, with its `mentions`, `score` and `typical_context`.

    The score is the average share of known skills in the contexts where the term appears.
    `alias_of` is the known skill that the term looks like a spelling variant of, or null if the
    term is new.
    """
    word_contexts = materialize(
        _count_word_contexts(tag_descriptions(payloads, taxonomy))
    )
    context_scores = word_contexts.groupBy("context").agg(
        *to_columns(
            f"sum(IF(word = '{_KNOWN_SKILL_TOKEN}', mentions, 0)) / (sum(mentions) + 1) AS skill_share"
        )
    )
    unknown_words = word_contexts.filter(
        f"word != '{_KNOWN_SKILL_TOKEN}' AND {matches('word', '[^0-9.]')}"
    )
    company_aggs = [
        "min(first_company) AS first_company",
        "max(last_company) AS last_company",
    ]
    bigram_stats = (
        join_group_aggregates(unknown_words, context_scores, ["context"])
        .groupBy("word", "next_word")
        .agg(
            *to_columns(
                "sum(mentions) AS mentions",
                "sum(mentions * skill_share) AS evidence",
                "max(struct(mentions, context)) AS commonest",
                *company_aggs,
            )
        )
    )
    word_stats = bigram_stats.groupBy("word").agg(
        *to_columns(
            "sum(mentions) AS mentions",
            "round(sum(evidence) / sum(mentions), 4) AS score",
            "max(commonest).context AS typical_context",
            "max(struct(mentions, next_word)) AS follower",
            *company_aggs,
        )
    )
    is_phrase = f"follower.mentions >= {FIXED_PHRASE_SHARE} * mentions"
    proposals = word_stats.filter(
        f"mentions >= {MIN_MENTIONS} AND score >= {MIN_SCORE} AND first_company != last_company"
    ).selectExpr(
        "*", f"concat_ws(' ', word, IF({is_phrase}, follower.next_word, NULL)) AS term"
    )
    return (
        proposals.selectExpr("*", _strip_separators("term") + " AS spelling")
        .join(_build_spelling_variants(taxonomy), "spelling", "left")
        .selectExpr("term", "alias_of", "mentions", "score", "typical_context")
    )


def _count_word_contexts(descriptions: DataFrame) -> DataFrame:
    """Count occurrences of each (context, word, next word) triple, with known skills masked."""
    skill_regex = (
        "'(?:' || array_join(array_append(matches.regex, '(?!)'), '|') || ')[a-z]*'"
    )
    masked_text = f"regexp_replace({lowercase_chars(DESCRIPTION_COLUMN)}, {skill_regex}, ' {_KNOWN_SKILL_TOKEN} ')"
    return (
        descriptions.selectExpr(
            "xxhash64(substring_index(posting_key, ':', 1)) AS company",
            once(words(masked_text)) + " AS words",
        )
        .selectExpr("*", "posexplode(words) AS (i, word)")
        .selectExpr(
            "company",
            "concat_ws(' ', get(words, i - 2), get(words, i - 1)) AS context",
            "word",
            f"nullif(get(words, i + 1), '{_KNOWN_SKILL_TOKEN}') AS next_word",
        )
        .groupBy("context", "word", "next_word")
        .agg(
            *to_columns(
                "count(*) AS mentions",
                "min(company) AS first_company",
                "max(company) AS last_company",
            )
        )
    )


def _strip_separators(expr: str) -> str:
    return regex_replace(expr, "[ ._/-]", "")


def _build_spelling_variants(taxonomy: DataFrame) -> DataFrame:
    """Map spelling variants to skills: the name without separators, plural and numeronym (`k8s`)."""
    numeronym = "concat(left(name, 1), length(name) - 2, right(name, 1))"
    return (
        taxonomy.selectExpr(
            "skill", _strip_separators(lowercase_chars("skill")) + " AS name"
        )
        .selectExpr(
            "skill", f"explode(array(name, name || 's', {numeronym})) AS spelling"
        )
        .groupBy("spelling")
        .agg(*to_columns("min(skill) AS alias_of"))
    )
