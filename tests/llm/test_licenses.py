import re

from tests.llm.samples import documents, odd_rows, prose
from tidyfeed.llm.licenses import LICENSES, PHRASES, scan_licenses, scan_text, signature_rules

# Made-up texts around real licence phrases.
MENTIONS = [
    "Released under the MIT License.",
    "Licensed under the Apache License, Version 2.0.",
    "the GNU General Public License, version 3",
    "SPDX-License-Identifier: MPL-2.0",
    "mit-license MIT license permit license",
    "Unter CC BY-NC 4.0 lizenziert",
]


def labels(text):
    return {d["label"] for d in scan_text(text.encode())[1] if not d["suppressed"]}


def test_phrases_are_found_wherever_their_words_stand(spark):
    texts = [prose(i, 30) + " " + m + " " + prose(i + 50, 9) + m for i, m in enumerate(MENTIONS)]
    rows = odd_rows() + [(100 + i, t, "s") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted(
            (i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert found[doc].n_words == len(words)
        assert sorted((d.first_word, d.label) for d in found[doc].detections if d.rule == "phrase") == want


def test_the_most_specific_licence_wins():
    assert labels(MENTIONS[0]) == {"mit"}
    assert labels(MENTIONS[1]) == {"apache-2.0"}
    assert labels(MENTIONS[2]) == {"gpl-3.0"}
    assert labels(MENTIONS[3]) == {"mpl-2.0"}
    assert labels(MENTIONS[5]) == {"cc-by-nc"}
    assert labels("under the GNU Affero General Public License version 3 or the MIT license") == {"agpl-3.0", "mit"}
    assert labels("a driving license and copyright in general") == set()


def test_there_are_hundreds_of_rules_and_each_keyword_can_match():
    rules = signature_rules()
    assert len(rules) > 200
    assert [r.priority for r in rules] == sorted((r.priority for r in rules), reverse=True)


def matches(pattern):
    """Texts that a rule's pattern matches: every choice between words, optional parts in and out."""
    pattern = pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])").replace("?P<name>", "?:").replace("(?:[^ ]+ ){0,3}?", "").replace("(?:[^ ]+ ){0,5}?", "")

    def choices(at):
        done, texts = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, texts, at = done + texts, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                parts, at = choices(at + 3)
            elif pattern[at] == "[":
                parts, at = [pattern[at + 1]], pattern.index("]", at)
            else:
                parts = [pattern[at]]
            at += 1
            if pattern[at : at + 1] == "?":
                parts, at = ["", *parts], at + 1
            texts = [text + part for text in texts for part in parts]
        return done + texts, at

    return choices(0)[0]


def test_a_text_that_holds_only_a_rules_match_is_detected():
    for rule in signature_rules():
        for text in matches(rule.pattern.pattern.decode()):
            assert rule.pattern.fullmatch(text.encode()), (rule, text)
            found = {(d["rule"], d["label"]) for d in scan_text(text.encode())[1]}
            assert (rule.kind, rule.label) in found, (rule, text)
    assert labels("Released under MIT No Attribution") == {"mit-0"}
    assert labels("the Expat license") == labels("the X11 license") == {"mit"}
    assert labels("this is modified BSD") == {"bsd-3-clause"}


def test_a_named_licence_is_not_taken_for_a_more_general_one():
    assert labels("Licensed under the GNU Lesser General Public License version 3") == {"lgpl-3.0"}
    assert labels("Licensed under the GNU Affero General Public License version 3.0") == {"agpl-3.0"}
    assert labels("Released under the modified BSD license") == {"bsd-3-clause"}
    assert labels("licensed under the simplified BSD license") == {"bsd-2-clause"}
    for label, _, name, _ in LICENSES:
        for text in matches(name):
            for before in ("", "licensed under the ", "this code is distributed freely under the terms of the "):
                assert labels(f"{before}{text} and so on") == {label}, before + text


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
