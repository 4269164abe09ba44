import re
from collections import Counter
from itertools import pairwise
from math import hypot, log
from random import Random
from textwrap import fill

import pytest

from tests.llm.support import (
    extra_columns_preserved,
    random_text,
    table,
    with_extra_columns,
)
from tidelog.llm.license_templates import TEMPLATES
from tidelog.llm.licenses import TemplateIndex, scan_licenses

FILE_SCHEMA = "repository string, path string, text string"
INDEX = TemplateIndex(TEMPLATES)

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
GPL = "SPDX-License-Identifier: GPL-3.0"


def term_counts(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter([*words, *pairwise(words)])


def test_similarity_matches_tf_idf_cosine_reference():
    license_terms = {
        (name, term) for name, text in TEMPLATES for term in term_counts(text)
    }
    doc_freq = Counter(term for _, term in license_terms)
    num_licenses = len(dict(TEMPLATES))

    def vectorize(text):
        idf = {
            term: 1 + log((1 + num_licenses) / (1 + doc_freq[term]))
            for term in term_counts(text)
        }
        weights = {
            term: (1 + log(n)) * idf[term] for term, n in term_counts(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    for line in [
        "This code is released under the MIT license",
        "the GNU Public License, the 2nd",
    ]:
        query_vector = vectorize(line)
        best_score = max(
            sum(query_vector.get(t, 0) * w for t, w in vectorize(x).items())
            for _, x in TEMPLATES
        )
        assert INDEX.detect([line], 0.1)[0][1] == pytest.approx(best_score)


def test_detects_every_template_in_header_comment():
    # The copyright holder and source code are synthetic test data.
    def make_source_file(license_text):
        comment = fill(
            " ".join(license_text.split()),
            72,
            initial_indent="# ",
            subsequent_indent="# ",
        )
        return f"# Copyright 2031 Quillon Widgets\n#\n{comment}\nimport sys\n{random_text(1, 300)}"

    matches = INDEX.detect([make_source_file(text) for _, text in TEMPLATES], 0.75)
    assert [(name, line) for name, _, line in matches] == [
        (name, 3) for name, _ in TEMPLATES
    ]


def test_license_overrides_all_rights_reserved_and_unrelated_text_is_ignored():
    texts = [
        f"All rights reserved.\n\n{MIT}",
        "They lost the license under the sofa.",
        random_text(1),
    ]
    assert INDEX.detect(texts, 0.75) == [("MIT", 1.0, 3), None, None]


def test_files_inherit_license_from_nearest_ancestor_in_repository(spark):
    rng = Random(1)
    license_texts = {"MIT": MIT, "Apache-2.0": APACHE, "NOASSERTION": "Ask first."}
    directories = [
        (rng.choice("rs"), *rng.choices(["a", "ab", "b"], k=rng.randint(0, 4)))
        for _ in range(300)
    ]
    license_by_dir = {
        directory: rng.choice(sorted(license_texts))
        for directory in directories[:20]
        if directory != ("s",)
    }
    files = [
        (d[0], "/".join([*d[1:], "LICENSE"]), license_texts[name])
        for d, name in license_by_dir.items()
    ]
    expected = {
        (r, path): name for (r, path, _), name in zip(files, license_by_dir.values())
    }
    for i, directory in enumerate(directories):
        files.append((directory[0], "/".join([*directory[1:], f"{i}.py"]), "pass"))
        ancestors = [
            directory[:depth]
            for depth in range(len(directory), 0, -1)
            if directory[:depth] in license_by_dir
        ]
        expected[files[-1][:2]] = license_by_dir[ancestors[0]] if ancestors else None
    rows = scan_licenses(table(spark, files, FILE_SCHEMA)).collect()
    assert {(row.repository, row.path): row.license for row in rows} == expected


def test_returns_one_row_per_edge_case_file(spark):
    inherited = ("Apache-2.0", "inherited", "LICENSE-APACHE")
    cases = [
        (("r", "LICENSE-MIT", MIT), ("MIT", "license_file", "LICENSE-MIT")),
        (
            ("r", "LICENSE-APACHE", APACHE),
            ("Apache-2.0", "license_file", "LICENSE-APACHE"),
        ),
        (
            ("r", "long.txt", f"{random_text(1, 60_000)}\n{GPL}"),
            ("GPL-3.0", "header", "long.txt"),
        ),
        (
            ("r", "v/copying.txt", None),
            ("NOASSERTION", "license_file", "v/copying.txt"),
        ),
        (("r", "/./v//x.py", ""), ("NOASSERTION", "inherited", "v/copying.txt")),
        (("r", "src/license.py", None), inherited),
        (("r", "src/license.py", None), inherited),
        (("r", "", ""), inherited),
        (("r", None, "pass"), (None, None, None)),
        ((None, "LICENSE", MIT), ("MIT", "license_file", "LICENSE")),
        ((None, "x.py", "pass"), (None, None, None)),
    ]
    files = with_extra_columns(
        table(spark, [file for file, _ in cases], FILE_SCHEMA), "license", "directory"
    )
    rows = scan_licenses(files).collect()
    actual = [
        (r.repository, r.path, r.license, r.license_origin, r.license_path)
        for r in rows
    ]
    assert Counter(actual) == Counter(
        (*file[:2], *expected) for file, expected in cases
    )
    assert all(
        extra_columns_preserved(row) and row.directory == "directory" for row in rows
    )
    assert scan_licenses(files.limit(0)).collect() == []


def test_declared_licenses_are_not_misclassified(spark):
    # The copyright holder and the Quillon license are fictional.
    copyright_notice = "Copyright 2031 Quillon Widgets.\nAll rights reserved.\n"
    tags = [
        "GPL-3.0-or-later",
        "EPL-2.0",
        "MIT OR Apache-2.0",
        "(GPL-2.0+ WITH Some-note) AND ISC",
    ]
    headers = {f"/* SPDX-License-Identifier: {tag} */\n{MIT}": tag for tag in tags} | {
        "<!-- SPDX-License-Identifier: 0BSD-->": "0BSD",
        "# SPDX-License-Identifier: ???": "NOASSERTION",
        copyright_notice + "See the LICENSE file.": "MIT",
        copyright_notice + "Licensed under the Quillon Source License.": "NOASSERTION",
        "Licensed under the GNU General Public License, version 4.": "NOASSERTION",
        "Licensed under the Apache License, Version 1.1.": "NOASSERTION",
        "Licensed under the BSD 4-Clause License.": "NOASSERTION",
        "Licensed under the GNU Library General Public License, version 2.": "LGPL-2.0",
        f"MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n{copyright_notice}": "MPL-1.1",
    }
    files = {f"{n}.c": case for n, case in enumerate(headers.items())} | {
        "LICENSE": (MIT, "MIT"),
        "closed/LICENSE": (copyright_notice, "LicenseRef-All-Rights-Reserved"),
        "custom/LICENSE": (copyright_notice + random_text(1, 200), "NOASSERTION"),
    }
    result = scan_licenses(
        table(spark, [("r", p, text) for p, (text, _) in files.items()], FILE_SCHEMA)
    )
    expected = {path: name for path, (_, name) in files.items()}
    assert {row.path: row.license for row in result.collect()} == expected
