import re
import textwrap
from collections import Counter

from corpus import SCHEMA, documents, made_texts

from strata.llm.licenses import KNOWN_LICENSES, find_licenses

MIT = next(text for name, text in KNOWN_LICENSES if name == "MIT")


def found(docs):
    return {(r["doc_id"], r["license_id"]): (r["whole_text"], r["n_lines"]) for r in find_licenses(docs).collect()}


def test_whole_texts_and_lines(spark):
    texts = [MIT, "Copyright (c) 2020 Someone\n\n" + MIT.upper().replace('"', "'").replace("\n", "  \n "), MIT + " and more",
             "some prose\nReleased under the MIT Licence\nmore prose\n* released under the MIT license.",
             "(C) 2011 A. Person. All rights reserved.\nLicensed under the Apache License, version 2.0",
             "It is released under the MIT License.", None, "", " \n "]
    assert found(documents(spark, texts)) == {(0, "MIT"): (True, 0), (1, "MIT"): (True, 0), (3, "MIT"): (False, 2), (4, "Apache-2.0"): (True, 1)}


def test_line_breaks_and_headings_do_not_matter(spark):
    widths = [textwrap.fill(MIT, width) for width in range(40, 120)]
    assert any(re.search(r"COPYRIGHT\nHOLDERS", text) for text in widths)
    assert found(documents(spark, widths)) == {(i, "MIT"): (True, 0) for i in range(len(widths))}
    headed = [f"{heading}\n\nCopyright (c) 2020 Someone. All rights\nreserved.\n\n{MIT}" for heading in ("MIT License", "The MIT License", "The MIT License (MIT)")]
    headed += [f"All rights\nreserved.\n{MIT}", f"(c) 2020 Someone. All\nrights reserved.\n{MIT}"]
    assert found(documents(spark, headed)) == {(i, "MIT"): (True, 0) for i in range(len(headed))}


def test_full_texts_of_common_licenses(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [next(text for name, text in KNOWN_LICENSES if name == wanted) for wanted in names]
    texts[0] = texts[0].replace("[yyyy] [name of copyright owner]", "2020 Someone")
    assert {key for key, (whole, _) in found(documents(spark, texts)).items() if whole} == set(enumerate(names))


def test_every_notice_in_the_documents_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT",
               "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    lines = Counter((r["doc_id"], line) for r in docs.collect() for line in (r["text"] or "").split("\n") if re.search("licen[sc]e", line, re.I))
    assert {line for _, line in lines} == set(notices)
    assert {key: n for key, (_, n) in found(docs).items()} == {(doc, notices[line]): n for (doc, line), n in lines.items()}


def test_clean_texts_repeated_rows_and_empty_table(spark):
    assert found(documents(spark, made_texts())) == found(spark.createDataFrame([], SCHEMA)) == {}
    twice = documents(spark, ["x\nSPDX-License-Identifier: MIT"])
    assert found(twice.unionAll(twice)) == {(0, "MIT"): (False, 2)}


def test_no_python_on_the_executors(spark, capsys):
    find_licenses(documents(spark, ["a"])).explain()
    assert "Python" not in capsys.readouterr().out
