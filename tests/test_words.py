import pytest

from rivulet.plans import words
from tests.oracle import assert_same, duck

CASES = [
    (words.tokenize_cased, words.TOKENIZE_CASED_SQL),
    (words.tokenize_lower, words.TOKENIZE_LOWER_SQL),
    (words.tokenize_whitespace, words.TOKENIZE_WHITESPACE_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.word_count_sql, words.WORD_COUNT_SQL_SQL),
    (words.word_count_having, words.WORD_COUNT_HAVING_SQL),
    (words.stream_word_running_counts, words.STREAM_WORD_RUNNING_COUNTS_SQL),
    (words.word_count_windows, words.WORD_COUNT_WINDOWS_SQL),
    (words.lateral_split_inner, words.LATERAL_SPLIT_INNER_SQL),
    (words.lateral_split_outer, words.LATERAL_SPLIT_OUTER_SQL),
    (words.text_sink_roundtrip, words.TEXT_SINK_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), duck(root, sql))
