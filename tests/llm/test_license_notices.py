"""License notices against a plain search, and retyped ones."""

import re

from seriesworks.llm.license_notices import NAMES, document_licenses, find_notices
from tests.llm.corpus import documents, made_up_texts


def test_exact_names_equal_a_plain_search(spark, tmp_path):
    texts = made_up_texts() | {
        100: "MIT-License\n(mit license) mit licenses, admit license", 101: "the GNU General Public License", 102: "Mit License é " * 400,
        103: "apache\tLICENSE mit license apache license", 104: "éapache license", 105: "general public general public license"}
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_licenses(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        labels = ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(places), first, last, labels)
        assert set(filter(None, labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_retyped_notices_are_found_with_their_edits(spark):
    # Made-up texts with misspelled notices.
    texts = {
        1: "x y. Permission is herby granted, free of charge, to any persn obtaining a copy. z",
        2: "Redistribution and use in source or binary forms, with or without modifications",
        3: "gnu genral public license",
        4: "permission is granted to use the road free of charge",
        5: "released under the mit licence",
    }
    rows = {r.doc_id: {(n.label, n.first_word, n.last_word, n.edits) for n in r.notices} for r in find_notices(documents(spark, texts)).collect()}
    assert rows == {1: {("mit", 2, 14, 2)}, 2: {("bsd", 0, 11, 4)}, 3: {("gpl", 1, 3, 1)}, 4: set(), 5: {("mit", 0, 4, 1)}}


def test_odd_tables(spark):
    table = documents(spark, {1: None, 2: "mit license"})
    assert find_notices(table.limit(0)).count() == 0
    assert sorted((r.doc_id, len(r.notices)) for r in find_notices(table.union(table)).collect()) == [(1, 0), (1, 0), (2, 1), (2, 1)]
