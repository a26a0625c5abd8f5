from random import Random

from pyspark.sql.functions import col

from tallyglass.llm import passages
from tallyglass.llm.passages import DedupUnits, remove_repeated_passages
from tests.building import collect_by_key, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

PASSAGE = generate_text(0, 51)


def test_removes_duplicate_passage_regardless_of_position_case_or_whitespace(spark):
    prefix = "🙂 " + generate_text(1, 20).lower().rstrip(".") + " "
    suffix = " and " + generate_text(2, 20)
    texts = {
        1: f"{generate_text(3, 40)}\n{PASSAGE}\nA short footer.",
        2: f"Title\n  {PASSAGE.upper().replace(' ', '  ')}\r\nA short footer.",
        3: prefix + PASSAGE + suffix,
        4: PASSAGE.replace(" ", "\n"),
        5: generate_text(4, 200),
        6: f"{generate_text(5, 40)}\nA short footer.",
    }
    deduped_df = remove_repeated_passages(make_documents_df(spark, list(texts.items())))
    actual = collect_by_key(deduped_df, "doc_id", "text", "removed_chars", "removed")
    assert {doc_id: row[0] for doc_id, row in actual.items()} == texts | {
        2: "Title\n  ",
        3: prefix + suffix,
        4: "",
    }
    span = {"start": len(prefix), "end": len(prefix + PASSAGE), "first_doc_id": 1}
    assert (actual[3][1:], actual[5][1:]) == ((len(PASSAGE), [span]), (0, []))


def test_line_dedup_matches_brute_force_on_skewed_data(spark):
    rng = Random(0)
    line_pool = [generate_text(seed, rng.randint(1, 6)) for seed in range(150)] + [
        generate_text(999, 5)
    ] * 150
    texts = ["\n".join(rng.choices(line_pool, k=6)) for _ in range(300)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        expected[doc_id] = []
        for line in text.split("\n"):
            expected[doc_id] += (
                [line] if line not in seen or len(line.split()) < 3 else []
            )
            seen.add(line)

    units = DedupUnits(min_words=3, sentence_runs=False)
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), units
    )
    actual = collect_by_key(deduped_df, "doc_id", "text", "removed")
    assert actual.keys() == expected.keys()
    for doc_id, (text, spans) in actual.items():
        assert [line for line in text.split("\n") if line] == expected[doc_id]
        removed_positions = {
            pos for span in spans for pos in range(span["start"], span["end"])
        }
        assert text == "".join(
            c for pos, c in enumerate(texts[doc_id]) if pos not in removed_positions
        )


def test_removes_duplicate_passage_that_starts_and_ends_mid_sentence(spark):
    passage = PASSAGE.lower().replace(".", "")
    rows = [(1, f"One {passage} here."), (2, f"A\u00a8b {passage} there.")]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_by_key(deduped_df, "doc_id", "text") == {
        1: rows[0][1],
        2: "A\u00a8b  there.",
    }


def test_removes_exactly_the_repeated_ngrams_from_near_duplicates(spark):
    rng = Random(0)
    texts = [generate_text(seed, 200) for seed in range(3)]
    for i in range(120):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words[rng.randint(0, 5) :]))
    rng.shuffle(texts)
    seen, expected = set(), {}
    for doc_id, words in enumerate(map(str.split, texts)):
        removed_positions = set()
        for start in range(len(words) - 29):
            ngram = tuple(words[start : start + 30])
            removed_positions.update(range(start, start + 30) if ngram in seen else ())
            seen.add(ngram)
        expected[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]

    deduped_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert {
        n: text.split() for n, text in values(deduped_df, "doc_id", "text")
    } == expected


def test_removes_short_line_at_document_frequency_threshold(spark):
    rows = [
        (n, f"{generate_text(n, 8)}\nShare this page" + "\nThanks" * 2 * (n > 0))
        for n in range(20)
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, [*rows, rows[-1]]))
    expected = [
        rows[0],
        *((n, text.replace("Share this page", "")) for n, text in rows[1:]),
    ]
    assert sort_rows(values(deduped_df, "doc_id", "text")) == sort_rows(
        [*expected, expected[-1]]
    )


def test_rank_determines_which_duplicate_paragraph_is_kept(spark):
    rows = [
        (1, "a b\nc\n\nx", None, None, None),
        (2, "a b c", None, None, 9),
        (3, "y\n \nA\nB C", None, None, 4),
    ]
    units = DedupUnits("paragraph", min_words=3, sentence_runs=False)
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), units, rank=col("n_chars")
    )
    assert collect_by_key(deduped_df, "doc_id", "text") == {
        1: "\n\nx",
        2: "",
        3: "y\n \nA\nB C",
    }


def test_self_repeating_text_keeps_first_unit_intact(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "Buy it now. " * 500)])
    )
    assert values(deduped_df, "text") == [("Buy it now. " * 10,)]


def test_batch_hashing_matches_per_text_hashing():
    words = PASSAGE.split()
    halves = [" ".join(words[:25]), " ".join(words[25:])]
    texts = [
        *halves,
        "A\u00a8b\u3000",
        PASSAGE,
        *(text or "" for _, text, *_ in make_edge_case_rows(500)),
    ]
    for units in (DedupUnits(), DedupUnits("paragraph", min_words=1)):
        expected = [units.hashed([text])[0].as_py() for text in texts]
        assert units.hashed(texts).to_pylist() == expected


def test_hashes_each_distinct_word_once_per_batch(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        passages, "xxh3_64_intdigest", lambda word: hashed_words.append(word) or 1
    )
    DedupUnits().hashed(["one two three " * 40] * 5)
    assert hashed_words == ["one", "two", "three"]


def test_line_matches_normalized_form_with_more_words_and_null_id_sorts_first(spark):
    rows = [
        (None, "A\u00a8b c"),
        (1, None),
        (2, "x\na \u0308b c"),
        (2, "x\na \u0308b c"),
        (3, ""),
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), DedupUnits(min_words=3)
    )
    deduped_row = (2, "x\n", 6, [{"start": 2, "end": 8, "first_doc_id": None}])
    expected = [
        (None, "A\u00a8b c", 0, []),
        (1, "", 0, []),
        deduped_row,
        deduped_row,
        (3, "", 0, []),
    ]
    assert sort_rows(values(deduped_df)) == sort_rows(expected)


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert sort_rows(values(deduped_df)) == sort_rows(
        (n, text or "", 0, []) for n, text, *_ in make_edge_case_rows()
    )
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
