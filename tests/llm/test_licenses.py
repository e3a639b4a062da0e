"""Tests for license detection on known examples and against brute-force template matching."""

import textwrap
from itertools import pairwise

from quotewright.llm.license_templates import LicenseTemplate, standard_templates
from quotewright.llm.licenses import read_templates, scan_licenses
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    TextGenerator,
    assert_built_in_only,
    make_documents,
    with_conflicting_columns,
)

# The copyright holders and works in these notices are fictional.
NOTICES = {
    "Released under the MIT Licence.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the terms of the GNU General Public License v2": "GPL-2.0",
    "The gadget library is available under the LGPLv2.1": "LGPL-2.1",
    "LICENSED UNDER CC BY-NC 4.0!": "CC-BY-NC-4.0",
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": (
        "CC-BY-SA-4.0"
    ),
    "(c) Example Ltd. All rights reserved. Licensed under MIT": "LicenseRef-Proprietary AND MIT",
    "Licensed under the Homemade Sharing License.": None,
    "This file is not licensed under the MIT License.": None,
    "Not licensed under the MIT License": None,
    "No longer distributed under the GNU Lesser General Public License, version 2.1.": None,
    "Licensed under Creative Commons Attribution-ShareAlike 2.0": "CC-BY-SA-2.0",
    "Licensed under Creative Commons Attribution-ShareAlike 7.0": None,
    "Licensed under the GNU General Public License, version 2.1": None,
    "Licensed under the GNU GPL v2 or later": "GPL-2.0",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": "Apache-2.0 OR MIT",
    "SPDX-License-Identifier: (LGPL-2.1+ WITH Own-exception) AND ISC": "ISC AND LGPL-2.1",
    "They studied at MIT under a professor who had a license to fish.": None,
}
FULL_TEXTS = {t.license: t.text for t in standard_templates() if len(t.text) > 5000}


def longest_template(license_id):
    """Return the license's longest template text, excluding its entry in ``FULL_TEXTS``."""
    variants = {t.text for t in standard_templates() if t.license == license_id}
    return max(variants - {FULL_TEXTS.get(license_id)}, key=len)


def test_detects_embedded_notices_without_false_positives(spark):
    text_gen = TextGenerator(1)
    texts = (
        f"{text_gen.text(80)}.\n{notice}\n{text_gen.text(80)}" for notice in NOTICES
    )
    result_df = scan_licenses(make_documents(spark, enumerate(texts)))
    assert_built_in_only(result_df)
    assert [
        licenses for _, licenses in collect_sorted_rows(result_df, "doc_id", "licenses")
    ] == list(NOTICES.values())


def test_detects_line_wrapped_notices_in_prose(spark):
    before = TextGenerator(7).text(80)
    after = TextGenerator(8).text(80)
    # These notices are synthetic.
    gpl = "This work is licensed under the GNU General\nPublic License, version 3."
    cases = {
        f"{before}. {gpl} {after}": "GPL-3.0",
        f"{before}. Released under the\nMIT License. {after}": "MIT",
        f"{before}\n\nReleased under the\r\nMIT License. {after}": "MIT",
        f"/* {before}. Released\n * under the\n * MIT License */ {after}": "MIT",
        f"{before}. They studied at MIT under\na professor with a license. {after}": None,
    }
    result_df = scan_licenses(make_documents(spark, enumerate(cases)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses", "dice") == [
        (n, license_id, license_id and 1.0)
        for n, license_id in enumerate(cases.values())
    ]


def test_distinguishes_licenses_regardless_of_line_wrapping(spark):
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "AGPL-3.0"]
    texts = []
    for name in names:
        lines = textwrap.wrap(longest_template(name), 50)
        texts.append("Copyright 2021 A. Holder\n\n" + "\n\n".join(lines))
        texts.append(
            "".join(f" * {line}\r\n" for line in lines)
            + f" */\n{TextGenerator(2).text(900)}"
        )
    actual = collect_sorted_rows(
        scan_licenses(make_documents(spark, enumerate(texts))),
        "doc_id",
        "license",
        "dice",
    )
    assert [license_id for _, license_id, _ in actual] == [
        name for name in names for _ in "ab"
    ]
    assert all(0.9 < dice <= 1 for *_, dice in actual)


def test_detects_multi_paragraph_license_in_source_files_and_manuals(spark):
    body = TextGenerator(5).text(900)
    lines = ["Copyright 2021 A. Holder. All rights reserved."]
    for sentence in longest_template("BSD-3-Clause").split(". "):
        lines += ["", *textwrap.wrap(sentence, 70)]
    block_comment, hash_comment, plain = (
        "".join(f"{prefix}{line}\n" for line in lines) for prefix in (" * ", "# ", "")
    )
    texts = [
        f"/*\n{block_comment} */\n{body}",
        f"{hash_comment}\n{body}",
        f"# Manual\n\n{body}\n\n## Licence\n\n{plain}\n## Thanks\n\n{body}",
    ]
    result_df = scan_licenses(make_documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "license") == [("BSD-3-Clause",)] * 3


def test_identifies_full_text_and_ignores_licenses_it_quotes(spark):
    cases = {
        f"Copyright A. Holder\n\n{text}": name for name, text in FULL_TEXTS.items()
    }
    cases |= {textwrap.fill(text, 60): name for name, text in FULL_TEXTS.items()}
    # This license version is fictional.
    cases[FULL_TEXTS["LGPL-3.0"].replace("Version 3, 29 June", "Version 4, 1 May")] = (
        None
    )
    result_df = scan_licenses(make_documents(spark, enumerate(cases)))
    assert len(FULL_TEXTS) == 13
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(cases.values())
    )


def test_loads_additional_templates_from_directory(spark, tmp_path):
    text_gen = TextGenerator(6)
    # Two long synthetic licenses; the second is a revision of the first.
    original = text_gen.text(5000)
    revised = text_gen.edited(original, 200)
    (tmp_path / "Long-1.0.txt").write_text(original, encoding="utf-8")
    (tmp_path / "Long-2.0+").write_text(revised, encoding="utf-8")
    templates = standard_templates() + read_templates(spark, str(tmp_path))
    texts = [
        text_gen.edited(original, 50),
        textwrap.fill(revised),
        original[:9000],
        "Licensed under MIT",
    ]
    result_df = scan_licenses(make_documents(spark, enumerate(texts)), templates)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [
        *enumerate(["Long-1.0", "Long-2.0+", None, "MIT"])
    ]


def test_length_filter_has_no_false_negatives(at_scale):
    def dice_similarity(*texts):
        left, right = (set(pairwise(text.split())) for text in texts)
        return 2 * len(left & right) / (len(left) + len(right))

    text_gen = TextGenerator(3)
    templates = [
        LicenseTemplate(f"L{size}", text_gen.text(size)) for size in (3, 7, 20, 60)
    ]
    texts = []
    for _, text, _ in text_gen.choices(templates, k=300):
        words = text.split()
        prefix = words[
            : text_gen.randint(len(words) // 2, len(words) * 2)
        ] * text_gen.randint(1, 2)
        texts.append(" ".join(prefix + text_gen.words(text_gen.randrange(len(words)))))
    best_matches = [
        max((dice_similarity(text, t.text), t.license) for t in templates)
        for text in texts
    ]
    expected = [
        (n, *(match if match[0] >= 0.8 else (None, None)))
        for n, match in enumerate(best_matches)
    ]
    result_df = scan_licenses(make_documents(at_scale, enumerate(texts)), templates)
    assert 50 < sum(score >= 0.8 for score, _ in best_matches) < 250
    assert_same_rows(result_df.select("doc_id", "dice", "license").collect(), expected)


def test_edge_cases_and_ties_are_deterministic(spark):
    notice = "free for all"
    templates = [
        LicenseTemplate("B", notice),
        LicenseTemplate("A", notice.upper()),
        LicenseTemplate("C", ""),
    ]
    rows = [(1, None), (2, ""), (3, notice), (3, notice), (None, notice)]
    rows.append((4, f"{TextGenerator(4).text(100_000)}. {notice}"))
    assert_same_rows(
        scan_licenses(
            with_conflicting_columns(make_documents(spark, rows)), templates
        ).collect(),
        [(n, None, None, None) for n in (1, 2)]
        + [(n, "A", 1.0, "A") for n in (None, 3, 4)],
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []
