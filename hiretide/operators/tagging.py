"""Tag job descriptions with skills from the taxonomy.

The taxonomy is compiled into a SQL expression, so tagging needs no join or shuffle, and the text
is processed in the task that read it.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hiretide.functions.patterns import Pattern, compile_pattern
from hiretide.functions.sql import collection_literal, true_indexes, quoted
from hiretide.functions.text import lowercase_chars
from hiretide.sources.scratch import materialize
from hiretide.sources.small import iter_slices

log = logging.getLogger(__name__)

RULES_PER_PASS = 2000
FACT_FIELDS = ("skill", "skill_category", "match_confidence")


def tag_skills(
    rows: DataFrame,
    taxonomy: DataFrame,
    column_mapping: Mapping[str, str],
    fields: Sequence[str] = FACT_FIELDS,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """For each text column, add an array column with one struct per matching taxonomy row.

    `column_mapping` maps text columns to output columns. Include `regex` in `fields` to locate a
    match afterwards. A taxonomy too large for one expression is applied in multiple passes.
    """
    result_type = f"ARRAY<STRUCT<{', '.join(f'{field}: STRING' for field in fields)}>>"
    tagged_df = rows.selectExpr(
        "*",
        *(
            f"{lowercase_chars(text_col)} AS lower_{text_col}"
            for text_col in column_mapping
        ),
        *(
            f"{collection_literal([], result_type)} AS {output_col}"
            for output_col in column_mapping.values()
        ),
    )
    for pass_index, rules in enumerate(iter_slices(taxonomy, rules_per_pass)):
        patterns = [resolve_rule_pattern(rows.sparkSession, rule) for rule in rules]
        labels_expr = collection_literal(
            list(map(_label, rules, patterns)), result_type
        )
        tagged_df = (materialize(tagged_df) if pass_index else tagged_df).withColumns(
            {
                output_col: F.expr(
                    f"concat({output_col}, {_matches(f'lower_{text_col}', patterns, labels_expr)})"
                )
                for text_col, output_col in column_mapping.items()
            }
        )
    return tagged_df.drop(*(f"lower_{text_col}" for text_col in column_mapping))


def skill_names_expr(matches_col: str) -> str:
    """Return a SQL expression for the sorted, distinct skill names in a column of matches."""
    return f"sort_array(array_distinct({matches_col}.skill))"


def resolve_rule_pattern(spark: SparkSession, rule: Row) -> Pattern:
    """Compile a rule's pattern. A null or invalid one matches nothing instead of raising."""
    if rule.pattern is None:
        return Pattern()
    try:
        pattern = compile_pattern(rule.pattern)
        for search in pattern.searches:
            getattr(spark._jvm, "java.util.regex.Pattern").compile(search.regex)
    except (ValueError, IllegalArgumentException) as error:
        log.warning(
            "ignoring the invalid pattern %r of %s: %s", rule.pattern, rule.skill, error
        )
        return Pattern()
    return pattern


def _label(rule: Row, pattern: Pattern) -> dict[str, str | None]:
    return {
        "skill": rule.skill,
        "skill_category": rule.category,
        "match_confidence": rule.confidence,
        "regex": pattern.regex,
    }


def _matches(text_col: str, patterns: Sequence[Pattern], labels_expr: str) -> str:
    rules_by_word = defaultdict(list)
    search_predicates = {}
    for index, pattern in enumerate(patterns):
        for word in pattern.words:
            rules_by_word[word].append(index)
        for search in pattern.searches:
            rules_by_word.setdefault(search.word, [])
        if pattern.searches:
            search_predicates[index] = " OR ".join(
                s.found_in(text_col, "known") for s in pattern.searches
            )

    word_delimiter = quoted(r"\W+")
    known_words_expr = f"""array_intersect(
        split({text_col}, {word_delimiter}), {collection_literal(list(rules_by_word), "ARRAY<STRING>")}
    )"""
    word_matches_expr = f"""flatten(transform(
        known, word -> {collection_literal(rules_by_word, "MAP<STRING, ARRAY<INT>>")}[word]
    ))"""
    rule_indexes_expr = (
        f"array_union({word_matches_expr}, {true_indexes(search_predicates)})"
    )
    return f"""IF({text_col} IS NULL, array(), transform(
        flatten(transform(array({known_words_expr}), known -> {rule_indexes_expr})), rule -> {labels_expr}[rule]
    ))"""
