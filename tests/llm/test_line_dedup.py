import random

from botsieve.llm import queries
from botsieve.llm.line_dedup import remove_repeated_lines
from tests.llm.support import documents, has_its_extras
from tests.support.rows import from_spark, from_table, collect_sorted_tuples


def expected_deduplicated_texts(texts):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return result


def test_duplicate_window_removal_matches_sequential_scan(spark):
    rng = random.Random(1)
    line_pool = [*"abcdefgh", " a", "b\r", "", " ", "grün"]
    texts = {
        n: "\n".join(rng.choices(line_pool, k=rng.randrange(12))) for n in range(150)
    }
    texts |= dict.fromkeys(range(200, 300), "the\nsame\nthree")
    texts[-1] = "\n".join(f"line {n % 15_000}" for n in range(20_000))
    texts[-2] = "a\nrepeated\nrow"
    null_cases = {400: None, None: "the\nsame\nthree"}
    rows = [*texts.items(), *null_cases.items(), (-2, texts[-2])]

    result = from_spark(remove_repeated_lines(documents(spark, rows)))
    expected = expected_deduplicated_texts(texts) | null_cases
    assert len(result) == len(rows) and all(map(has_its_extras, result))
    assert all(row["text"] == expected[row["doc_id"]] for row in result)
    spans = {row["doc_id"]: row["removed_lines"] for row in result}
    assert spans[-1] == [{"start": 15_000, "end": 20_000}]
    assert spans[200] == spans[400] == [] and spans[201] == [{"start": 0, "end": 3}]


def test_empty_input_returns_no_rows(spark):
    assert from_spark(remove_repeated_lines(documents(spark, []))) == []


def test_query_matches_sequential_scan_on_recorded_corpus(spark, recorded_dir):
    texts = {
        row["doc_id"]: row["text"] for row in from_table(recorded_dir, "documents")
    }
    result = queries.line_dedup(spark, recorded_dir)
    assert dict(
        collect_sorted_tuples(result, "doc_id", "text")
    ) == expected_deduplicated_texts(texts)
