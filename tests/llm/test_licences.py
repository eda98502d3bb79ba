import math
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, table
from tierline.llm import Template, licences, queries, scan_licences
from tierline.llm.licence_templates import NOTICES, TEMPLATES

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    mentions = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        doc_id,
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_mentions_match_brute_force_on_edge_cases_without_python_udfs_or_shuffle(
    spark, tmp_path
):
    gen = TextGenerator(1)
    fragments = [*PHRASES, *" ".join(PHRASES).split(), "CC", "By", "é", "4"]
    texts = [
        "".join(
            gen.choice(fragments) + gen.choice([" ", " ", "-", "_\n", "", "\u00a0"])
            for _ in range(count)
        )
        for count in gen.choices(range(12), k=200)
    ]
    texts += [
        None,
        "",
        "...",
        f"{gen.text(100_000)} All Rights Reserved",
        "cc by " * 5000,
        "ALL RİGHTS RESERVED",
    ]
    rows = [*enumerate(texts), (None, "cc by"), (1, "cc by"), (1, "cc by")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.licence_scan(spark, str(tmp_path))
    assert_same_rows(
        result.drop("labels", "score"), [brute_force(*row) for row in rows]
    )
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )


def test_each_notice_matches_only_its_own_label(spark):
    docs = table(
        spark,
        [
            (doc_id, f"Some words first. {notice.wording}.")
            for doc_id, notice in enumerate(NOTICES)
        ],
    )
    for row in scan_licences(docs).collect():
        notices = [
            (match.label, match.start) for match in row.matches if not match.is_mention
        ]
        assert (
            (NOTICES[row.doc_id].label, 3) in notices
            and len(dict(notices)) == 1
            and row.score == 1
        )


def test_fuzzy_match_requires_key_phrases_and_word_order(spark):
    templates = [
        Template(
            "demo",
            "you may freely use this work under the [Demo Licence] of the [blue heron] society",
        )
    ]
    texts = [
        "you may freely use this fine work under the demo licence of the great blue heron society",
        "you may use this text under the demo licence of the blue heron society",
        "you may freely use this work under the demo licence of the grey heron society",
        "blue heron society of the demo licence under the work this use freely may you",
        "nothing but demo licence and a blue heron",
    ]
    rows = (
        scan_licences(table(spark, enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.matches] for row in rows] == [
        ["demo"],
        ["demo"],
        [],
        [],
        [],
    ]
    assert [row.score for row in rows] == [1, pytest.approx(0.85, abs=0.05), 0, 0, 0]


def test_matching_does_not_reread_or_retokenise_texts(spark, tmp_path):
    table(spark, [(1, "under the MIT License")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.licence_scan(spark, str(tmp_path))
    assert not any("documents.parquet" in path for path in result.inputFiles())
    assert (
        "regexp_extract_all"
        not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert result.first().labels == "mit"


def test_outline_is_empty_unless_text_has_all_keywords_of_a_template(spark):
    docs = table(
        spark,
        enumerate(["Shared under the MIT License.", "the license of the heron", None]),
    )
    outlines = licences._build_outlines(docs, TEMPLATES).select(
        "doc_id", "n_words", "outline"
    )
    assert_same_rows(
        outlines, [(0, 5, "- under the mit license"), (1, 5, ""), (2, 0, "")]
    )


def test_non_candidate_rows_count_towards_idf_weights(spark):
    rows = [
        (1, "Demo Licence"),
        (2, "free free"),
        (2, "free free"),
        (None, "FREE demo"),
        (3, None),
        (4, ""),
    ]
    result = scan_licences(
        table(spark, rows), [Template("demo", "free [demo licence]")]
    )
    free_idf, demo_idf, licence_idf = (
        math.log1p((len(rows) + 1) / (doc_freq + 1)) for doc_freq in (3, 2, 1)
    )
    score = round((demo_idf + licence_idf) / (free_idf + demo_idf + licence_idf), 6)
    expected = [
        (1, 2, score),
        (2, 2, 0.0),
        (2, 2, 0.0),
        (None, 2, 0.0),
        (3, 0, 0.0),
        (4, 0, 0.0),
    ]
    assert_same_rows(result.select("doc_id", "n_words", "score"), expected)
    assert scan_licences(table(spark, [])).isEmpty()


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    characters = [chr(code) for code in range(256)]
    texts = [
        *(f"OK{character}ok" for character in characters),
        "O\N{KELVIN SIGN} ok",
        "É OK ok",
        "é OK ok",
    ]
    result = scan_licences(
        table(spark, enumerate(texts)),
        [Template("plain", "ok ok"), Template("wide", "É ok")],
    )
    expected = [
        ["plain"] if character.isascii() and not character.isalnum() else []
        for character in characters
    ]
    assert [row.labels for row in result.orderBy("doc_id").collect()] == [
        *expected,
        [],
        ["plain", "wide"],
        ["plain"],
    ]
