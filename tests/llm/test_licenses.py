import itertools
import re

import pytest

from jobloom.llm.licenses import KEY_PHRASES, LicenseTemplate, scan_licenses
from jobloom.llm.queries import license_notices
from tests.helpers import collect_dicts, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    write_corpus,
)

# The copyright holders are fictional.
LICENSE_NOTICES = {
    '# Copyright 2031 Acme Ltd.\n# Licensed under the Apache License, Version 2.0 (the "License");': "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "Neither the name of Acme Widgets nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.": "bsd-3-clause",
    "Photo released under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under CC BY-NC 4.0. cc_by_nc. UNDER THE MIT LICENSE": "cc-by-nc,mit",
    "This work is licensed under the GNU Special Public License, version 3.": "",
    "under the mit licenseé, cc by ncx, cc by nc": "",
}


def test_template_automaton_matches_equivalent_regex():
    markup = "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> "
    markup += '<<var;words=2>> <<var;match="b b|c">> a'
    template = LicenseTemplate("x", markup)
    pattern = re.compile("a(bc?)?.{0,2}(bb|c)a")
    for length in range(9):
        for letters in map("".join, itertools.product("abc", repeat=length)):
            matches = list(template.matches([letter.encode() for letter in letters]))
            assert bool(matches) == bool(pattern.search(letters))
            assert all(
                pattern.fullmatch(letters[start:end]) and 0 < completeness <= 1
                for start, end, completeness in matches
            )


@pytest.mark.parametrize(
    "markup",
    ["", "<<var>>", "a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        LicenseTemplate("x", markup)


def test_query_matches_naive_search_and_adds_template_labels(
    spark, sample_dir, tmp_path
):
    texts = [
        *LICENSE_NOTICES,
        *read_sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        random_text(0, 250_000) + " cc by nc",
    ]
    rows_by_id = collect_by_id(license_notices(spark, write_corpus(tmp_path, texts)))
    assert [
        rows_by_id[doc_id]["labels"] for doc_id in range(len(LICENSE_NOTICES))
    ] == list(LICENSE_NOTICES.values())
    for doc_id, text in enumerate(texts):
        words, row = (
            re.findall(
                "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
            ),
            rows_by_id[doc_id],
        )
        matches = [
            (start, label)
            for phrase, label in KEY_PHRASES.items()
            for start in range(len(words))
            if phrase.startswith(words[start])
            and words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = [
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        ]
        assert [
            row[name]
            for name in ("n_words", "n_base", "first_word", "last_word", "base_labels")
        ] == expected
        assert set(labels) <= set(row["labels"].split(",")) and (
            0 < row["score"] <= 1
        ) == bool(row["labels"])


def test_handles_custom_templates_column_name_collisions_and_empty_input(spark):
    custom_templates = [
        LicenseTemplate(
            "house",
            "property of <<var;words=3>> do not copy <<beginOptional>>or share this<<endOptional>>",
        )
    ]
    docs = make_documents_df(
        spark, ["Note: property of Acme Ltd; do not copy."]
    ).selectExpr("*", "'x' AS n_words", "1 AS notices")
    expected_notice = {
        "label": "house",
        "first_word": 1,
        "end_word": 8,
        "completeness": 5 / 8,
        "key_phrase": False,
    }
    assert values(scan_licenses(docs, custom_templates), "n_words", "notices") == [
        (8, [expected_notice])
    ]
    assert collect_dicts(scan_licenses(make_documents_df(spark, []))) == []
