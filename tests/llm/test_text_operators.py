"""Operators on single texts against plain statements of their rules, with odd rows."""

from __future__ import annotations

import base64
import bz2
import gzip
import random
import re
from collections import Counter

import pyarrow as pa

from wordtally.llm import chat, pii, quality, secrets, token_counts
from wordtally.llm.encoder import opened

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n", "a " * 9, "x\nx\n\n\ny\nx \n", "é É\né É", "a b c d e f g h\na b c d e f g h i", "|<>|\r\n|<>|\r\n", "w" * 70_000, "it's THE end...of; «mot».x 12,5%", "a<|endoftext|>b", "日本語 text"]


def _traits(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_traits_of_odd_texts():
    found = quality.traits(pa.array(ODD))
    assert [[int(found[t][i]) for t in quality.TRAITS[:5]] for i in range(len(ODD))] == [_traits(t) for t in ODD]


def test_quality_keeps_prose_and_drops_noise(spark):
    prose = "the cat sat on a mat and then it went to see what was in the old house by the sea " * 1
    rows = [(i, f"{prose} number {i} of the many rows we have here to read", "x") for i in range(60)]
    rows += [(100 + i, " ".join(f"{w}$$$" for w in f"{prose} {i}".split()), "x") for i in range(12)] + [(200, None, "x"), (201, "", None)]
    found = {r.doc_id: r.kept for r in quality.assess(spark.createDataFrame(rows, "doc_id long, text string, quality string")).collect()}
    assert all(found[i] for i in range(60)) and not any(found[i] for i in found if i >= 100)
    assert quality.assess(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_encode_as_whole_texts_do():
    encoder = opened(token_counts.tokenizer_path())
    expected = encoder._encode([t or "" for t in ODD])
    found = []
    for _, lengths, ids in encoder.parts(pa.array(ODD)):
        ends = lengths.cumsum()
        found += [ids[e - n : e].tolist() for e, n in zip(ends, lengths)]
    assert found == expected and encoder.lengths(pa.array(ODD)).tolist() == [len(x) for x in expected]


def test_token_counts_come_from_the_cache_the_second_time(spark, scratch):
    docs = spark.createDataFrame([(None, None, 1), (1, "a b", 1), (1, " a b ", 2), (2, "c", 3)], "doc_id long, text string, digest int")
    run = lambda: sorted((r.n_bytes, r.n_tokens, r.cached) for r in token_counts.count_tokens(docs, token_counts.tokenizer_path(), f"{scratch}/cache").collect())
    assert run() == [(0, 0, False), (1, 1, False), (3, 2, False), (5, 2, False)]
    assert run() == [(0, 0, True), (1, 1, True), (3, 2, True), (5, 2, True)]


def test_secrets_in_nested_layers():
    secret = "password=abcdefghijklmnop"  # made up for the test
    inner = base64.b64encode(gzip.compress(secret.encode())).decode()
    text = f"see %22{base64.b64encode(inner.encode()).decode()}%22 end"
    base, found = secrets.all_secrets(text)
    assert base == [] and [kind for kind, _, _ in found] == ["assign"]
    assert secrets.all_secrets(f"x {secret}")[0] == [("assign", 2, 27)]
    assert secrets.all_secrets("%25%32%35 %% \\u00zz")[1] == []


def test_every_copy_of_an_encoded_secret_is_listed():
    secret = base64.b64encode(b"password=abcdefghijklmnop").decode()  # made up for the test
    first, second = secrets.all_secrets(f"{secret}\n\n{secret} end")[1]
    assert second == (first[0], *(at + len(secret) + 2 for at in first[1:]))


def test_secrets_in_text_of_two_bytes_a_character():
    secret = "run password=abcdefghijklmnop"  # made up for the test, as shells take encoded commands
    for encoding in ("utf-16-le", "utf-16-be", "utf-16"):
        inner = base64.b64encode(secret.encode(encoding)).decode()
        ((kind, start, end),) = secrets.all_secrets(f"powershell -e {inner} end")[1]
        assert kind == "assign" and 14 < start < 32 and len(inner) + 10 <= end <= len(inner) + 14
        twice = base64.b64encode(inner.encode(encoding)).decode()
        assert [s[0] for s in secrets.all_secrets(twice)[1]] == ["assign"]


def test_open_secrets_match_the_patterns_as_written(spark):
    import hashlib
    import random
    import re

    patterns = {  # each pattern, and the least length of the group that counts
        "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", "'", '"', " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "f00", "Zz-_.", "é", "\n", "ſecret"]
    rng = random.Random(1)  # made-up credentials
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(4000)] + ["", None]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, (p, group, least)) in enumerate(patterns.items()) for m in re.finditer(p, texts[row.doc_id] or "") if len(m[group]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[3] == kind for s in spans) for kind in patterns]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(row.spans.split(","))


def test_secrets_in_layers_that_are_not_clean_text():
    secret = b"password=abcdefghijklmnop"  # made up for the test, as is the noise around it
    noise = bytes(random.Random(1).randbytes(300))
    coded = lambda data: base64.b64encode(data).decode()
    wrapped = lambda data: base64.encodebytes(data).decode()
    two = gzip.compress(b"a first stream") + gzip.compress(secret)
    texts = [coded(b"\xff\x00 " + secret), coded("\u00a0\ufeff\f".encode() + secret), "v1/" + coded(secret), "id_" + coded(gzip.compress(secret))]
    texts += [wrapped(gzip.compress(noise + b" " + secret)), wrapped(b"-" * 45 + secret), coded(two), "%FF" + "".join(f"%{b:02x}" for b in secret)]
    texts += [coded(bz2.compress(bytes(65 << 20) + secret))]
    assert [{kind for kind, _, _ in secrets.all_secrets(text)[1]} for text in texts] == [{"assign"}] * len(texts)


def test_pseudonyms_keep_form_and_link(spark):
    # numbers and names made up for the test
    texts = ["card 4111111111111111 or 4111 1111 1111 1111", "4111111111111111", "on 1980-02-29, not 1980-02-30", "at 10.0.0.1 not 999.1.1.1", "call +1 (555) 555-0100", "to a.b@example.org", "1234567890123", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.text, r.n_replaced) for r in pii.pseudonymise(docs).collect()}
    card = found[1][0]
    assert card != texts[1] and found[0] == (f"card {card} or {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}", 2)
    assert spark.range(1).selectExpr(f"luhn_check('{card}')").first()[0]
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, not 1980-02-30", found[2][0]) and found[2][1] == 1
    assert found[3][0].endswith("not 999.1.1.1") and found[3][1] == 1
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", found[4][0]) and "a.b@" not in found[5][0]
    assert found[6] == (texts[6], 0) and found[7] == (None, 0) and found[8] == ("", 0)


def test_card_numbers_beside_other_numbers(spark):
    # test numbers of card issuers, with made-up numbers beside them
    card, other = "4111111111111111", "5500000000000004"
    forms = ["{} 12/27", "{} 123", "no. 7 {}", "12 34 {} 99", "{} 10.0.0", "2019 2020 {}", "{}"]
    texts = [f.format(card) for f in forms] + [f"{card} {other}", "4111 1111 1111 1111 123", f"{card} 555-555-0100"]
    found = [(r.text, r.n_replaced) for r in pii.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)).orderBy("doc_id").collect()]
    new = found[6][0]
    assert new != card and found[:7] == [(f.format(new), 1) for f in forms]
    assert found[7][0].startswith(f"{new} 5") and other not in found[7][0] and found[7][1] == 2
    assert found[8] == (f"{new[:4]} {new[4:8]} {new[8:12]} {new[12:]} 123", 1)
    assert found[9][0].startswith(f"{new} ") and "555-555-0100" not in found[9][0] and found[9][1] == 2


def test_ordinary_numbers_stay(spark):
    rng = random.Random(6)
    row = lambda n, low, high, sign=" ": sign.join(str(rng.randrange(low, high)) for _ in range(n))
    isbn = lambda: "978" + "".join(str(rng.randrange(10)) for _ in range(10))
    texts = [row(12, 10, 100) for _ in range(300)] + [row(8, 1000, 9999) for _ in range(300)] + [row(9, 1000, 9999, "-") for _ in range(99)]
    texts += [" ".join(map(str, range(y, y + 4))) for y in range(1900, 2100)] + [isbn() for _ in range(300)]
    texts += [" ".join(f"{rng.randrange(100, 9999) / 100:.2f}" for _ in range(8)) for _ in range(300)]
    texts += ["version 5.11.13.2", "v5.11.13.2", "1700000000000", row(5000, 0, 10**6)]
    found = pii.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [texts[r.doc_id] for r in found.where("n_replaced > 0").collect()] == []
    cards = ["4111-1111-1111-1111", "3782 822463 10005", "378282246310005", "3056 930902 5904", "6011000990139424"]  # test numbers of issuers
    found = pii.pseudonymise(spark.createDataFrame([(c,) for c in cards], "text string")).collect()
    assert all(r.n_replaced == 1 and re.sub("[0-9]", "0", r.text) == re.sub("[0-9]", "0", c) != r.text for r, c in zip(found, cards, strict=True))


def test_dates_and_phone_numbers_of_many_countries(spark):
    # dates and numbers made up for the test
    texts = ["31.12.1980", "12/31/1980", "1.2.1980", "29-02-1980", "30.02.1980", "+49 30 1234567", "+33 1 23 45 67 89", "+44 (20) 7946-0958"]
    found = {texts[r.doc_id]: (r.text, r.n_replaced) for r in pii.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)).collect()}
    assert found.pop("30.02.1980") == ("30.02.1980", 0)
    assert all(new != old and n == 1 for old, (new, n) in found.items())
    forms = [r"(1[3-9]|2\d|3[01])\.(0[1-9]|1[012])\.\d{4}", r"(0[1-9]|1[012])/(1[3-9]|2\d|3[01])/\d{4}", r"\d\d?\.\d\d?\.\d{4}", r"29-02-\d{4}", r"\+49 \d\d \d{7}", r"\+33 \d( \d\d){4}", r"\+44 \(\d\d\) \d{4}-\d{4}"]
    assert all(re.fullmatch(form, new) for form, (new, _) in zip(forms, found.values(), strict=True))
    days = spark.range(3000).selectExpr("date_format(date_add(date'1979-01-01', cast(id as int)), 'dd.MM.yyyy') as text")
    assert pii.pseudonymise(days).select("text").distinct().count() == 3000


def test_pseudonyms_are_one_to_one(spark):
    addresses = spark.range(3000).selectExpr("concat('10.0.', id div 256, '.', id % 256) as text")
    assert pii.pseudonymise(addresses).select("text").distinct().count() == 3000


def _plain_dialogue(turns, speaker):
    """A dialogue from one side, written down turn by turn."""
    text, mask = "", []
    for who, said in turns:
        text += "<|assistant|>\n" if who == speaker else "<|system|>\n" if who == "system" else f'<|user name="{who}"|>\n' if who else "<|user|>\n"
        start, text = len(text), text + (said or "") + "<|end|>"
        mask += [(start, len(text))] if who == speaker else []
        text += "\n"
    return text, mask


def test_long_dialogues_are_rendered_whole_for_everyone(spark):
    # dialogues made up for the test; one speaker comes in late
    turns = [("system", "Be kind.")] + [(["Ann", "Bob"][i % 2], f"turn {i}") for i in range(25)] + [("Eve", "late"), (None, None)]
    rows = [(1, i, who, said, "x") for i, (who, said) in enumerate(turns)] + [(2, None, "Ann", "ok", "x")] * 3 + [(2, None, "Bob", "ok", "x")] + [(3, 0, "system", "x", "x")]
    table = spark.createDataFrame(rows * 1 + rows[:5], "conv_id long, turn long, role string, text string, part string").repartition(4)
    found = {(r.conv_id, r.part, r.participant): (r.text, [(m.start, m.end) for m in r.mask]) for r in chat.perspectives(table, per_example=10).collect()}
    parts = [turns[:10], turns[:1] + turns[10:20], turns[:1] + turns[20:]]
    wanted = {(1, i, who): _plain_dialogue(part, who) for i, part in enumerate(parts) for who in ("Ann", "Bob", "Eve")}
    wanted |= {(2, -1, who): _plain_dialogue([("Ann", "ok")] * 3 + [("Bob", "ok")], who) for who in ("Ann", "Bob")}
    assert found == wanted
    many = spark.createDataFrame([(1, None, "Ann", f"t{i}") for i in range(100)], "conv_id long, turn long, role string, text string")
    split = chat.perspectives(many, per_example=10).collect()
    assert len(split) > 5 and sum(r.n_turns for r in split) == 100 and all(r.part < 0 for r in split)
    assert chat.perspectives(table.where("conv_id > 5")).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # a dialogue made up for the test
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bob", None), (1, 3, "Ann", "Bye"), (1, 3, "Ann", "Bye"), (2, 0, "system", "x")]
    found = {r.participant: r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    ann = found["Ann"]
    assert set(found) == {"Ann", "Bob"} and (ann.n_turns, ann.n_own) == (4, 2)
    assert [ann.text[s.start : s.end] for s in ann.mask] == ["Hi < |end|><|end|>", "Bye<|end|>"]
    assert '<|user name="Bob"|>\n<|end|>' in ann.text and "<|assistant|>\n<|end|>" in found["Bob"].text
