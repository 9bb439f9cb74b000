import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from parcelweave.llm.license_templates import TEMPLATES
from parcelweave.llm.licenses import scan_licenses
from parcelweave.sources.tables import create_local_df
from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, by_id, random_text

FILES_SCHEMA = "doc_id long, path string, text string"


def header(notice: str) -> str:
    return textwrap.indent(textwrap.fill(notice), "# ") + "\n" + random_text(3, 300)


def test_files_use_declared_license_or_inherit_nearest(spark):
    # The repository and its owner are fictional.
    bsd = f"Copyright (c) Example Owner\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][-1]}"
    cases = {
        "a/LICENSE": (textwrap.fill(TEMPLATES["MIT"][-1]), "MIT", "a/LICENSE"),
        "a/main.py": (random_text(1, 80), "MIT", "a/LICENSE"),
        "./a//deep/er/empty.py": (None, "MIT", "a/LICENSE"),
        "a/own.py": (header(TEMPLATES["GPL-2.0"][-1]), "GPL-2.0", "a/own.py"),
        "a/lib.py": (header(TEMPLATES["LGPL-3.0"][-1]), "LGPL-3.0", "a/lib.py"),
        "a/end": (
            f"{random_text(2, 30_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "a/end",
        ),
        "a/vendor/Copying.txt": (bsd, "BSD-3-Clause", "a/vendor/Copying.txt"),
        "a/vendor/x/y.c": ("", "BSD-3-Clause", "a/vendor/Copying.txt"),
        "a/vendored/y.c": ("", "MIT", "a/LICENSE"),
        "a/other/LICENSE": (random_text(4, 50), "NOASSERTION", "a/other/LICENSE"),
        "a/other/z.c": ("", "NOASSERTION", "a/other/LICENSE"),
        "b/LICENSE-1": (TEMPLATES["MIT"][0], "MIT", "b/LICENSE-1"),
        "b/LICENSE-2": (TEMPLATES["ISC"][0], "ISC", "b/LICENSE-2"),
        "b/tied.py": ("", "MIT", "b/LICENSE-1"),
        None: ("no path", None, None),
        **{f"c/{n}": (text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [(None, path, text) for path, (text, _, _) in cases.items()] * 2
    files = create_local_df(spark, rows, FILES_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(1))
    )
    actual = scan_licenses(files).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.license, row.evidence_path) == cases[row.path][1:]
        assert (row.basis == "inherited") == (row.evidence_path not in (row.path, None))


def test_detects_notice_inline_with_other_text(spark):
    # The files and their owner are fictional.
    owner, mit = "# Copyright (c) 2020 Acme Corp", "Licensed under the MIT License."
    filler = random_text(5, 400, per_line=400)
    expected = {
        f"{owner}. {mit}\n{random_text(1, 50)}": "MIT",
        f"{owner}, licensed under\n# the MIT License by Acme and friends": "MIT",
        f"{owner}. All rights reserved. {mit}": "MIT",
        f"{owner}. All rights reserved.\n# {mit}": "MIT",
        f"{owner}. All rights reserved. {filler}": "LicenseRef-Proprietary",
        f"{owner}. The people at MIT hold a license to dig under the river.": "ISC",
        **{
            f"{filler} {text} {filler}": name
            for name in TEMPLATES
            for text in TEMPLATES[name]
        },
    }
    rows = [(n, f"a/{n}.py", text) for n, text in enumerate(expected)]
    rows.append((-1, "a/LICENSE", TEMPLATES["ISC"][0]))
    actual = by_id(scan_licenses(create_local_df(spark, rows, FILES_SCHEMA)))
    assert [actual[n]["license"] for n in range(len(expected))] == list(
        expected.values()
    )


def test_cosine_similarity_matches_brute_force_and_root_license_is_inherited(spark):
    templates = {
        "Red": ["free to use and share"],
        "Blue": ["not free, not to share at all"],
    }
    texts = [
        "Free to use, free to share!",
        "Not at all free to share.",
        "use it",
        "other words",
    ]

    def count_terms(text: str) -> Counter:
        return Counter(re.findall(r"\w+", text.lower()))

    def compute_tfidf(text: str) -> Counter:
        doc_freq = Counter(term for document in texts for term in count_terms(document))
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(texts)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    rows = zip(range(4), ["LICENSE", "b", "c", "d/e"], texts)
    actual = by_id(
        scan_licenses(
            create_local_df(spark, rows, FILES_SCHEMA), templates, min_cosine=0.1
        )
    )
    for doc_id, text in enumerate(texts[:3]):
        cosine, name = max(
            (
                sum(
                    weight * compute_tfidf(template)[term]
                    for term, weight in compute_tfidf(text).items()
                ),
                name,
            )
            for name, (template,) in templates.items()
        )
        assert actual[doc_id]["license"] == name
        assert actual[doc_id]["cosine"] == pytest.approx(cosine, abs=1e-5)
    assert (actual[3]["license"], actual[3]["basis"]) == ("Red", "inherited")


def test_empty_table(spark):
    assert scan_licenses(create_local_df(spark, [], FILES_SCHEMA)).collect() == []
