from __future__ import annotations

import re

from tests.llm.conftest import sentence
from tickgate.llm.licenses import NOTICES, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_every_notice_is_found_in_other_text(documents):
    rows = [(number, f"{sentence(number, 50)} {notice.text}. {sentence(-number, 50)}") for number, notice in enumerate(NOTICES)]
    found = {row["doc_id"]: row for row in scan_licenses(documents(rows)).collect()}
    for number, notice in enumerate(NOTICES):
        assert notice.label in found[number]["labels"].split(",")
        assert found[number]["score"] == 1.0


def test_notices_need_their_key_phrases_and_may_be_edited(documents):
    whole = next(notice.text for notice in NOTICES if notice.label == "bsd")
    rows = [
        (1, whole.replace("binary", "other")),
        (2, "# " + whole.replace("with or without modification", "modified or not")),
        (3, " ".join(reversed(whole.split()))),
        (4, "the mit license"),
    ]
    found = {row["doc_id"]: row for row in scan_licenses(documents(rows)).collect()}
    assert [found[key]["labels"] for key in (1, 2, 3, 4)] == ["", "bsd", "", "mit"]
    assert 0.5 < found[2]["score"] < 1
    assert found[1]["score"] == 0


def test_no_documents(documents):
    assert scan_licenses(documents([])).collect() == []
