"""Prose in scripts without spaces, loss masks in packing, clashing names and tied turns."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bpe, chat_log, line_rules, packing, sharding

# Made-up prose: plain sentences about the weather, repeated with other numbers.
CHINESE = "".join(f"今天的天气很好，我们走了{n}公里，然后回家吃饭。" for n in range(30))
JAPANESE = "\n".join(f"きのうは雨が降ったので、{n}時まで家で本を読んでいました。" for n in range(12))
THAI = "".join(f"วันนี้อากาศดีมากเราเดินไปตลาด{n}ครั้งแล้วกลับบ้าน" for n in range(30))


@pytest.mark.parametrize("text,kept", [
    (CHINESE, True), (JAPANESE, True), (THAI, True), ("你好", False), ("two words", False), ("", False), (None, False)])
def test_prose_without_spaces_is_kept(spark, text, kept):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [row.text for row in line_rules.clean_documents(docs).collect()] == [text] * kept
    rules = line_rules.measure(docs).first().rules
    assert rules.base_failed == (rules.n_words < 10) and not (rules.kept and rules.base_failed)


def test_furniture_in_four_languages(spark):
    clean = ["Nach oben führt nur ein schmaler Weg.", "Il faut lire la suite avant de juger, dit-elle.",
             "Quiero leer más libros este año.", "Sie müssen sich vorher bei uns anmelden."]
    furniture = ["Datenschutzerklärung | Impressum", "© 2021 Beispiel GmbH. Alle Rechte vorbehalten.", "MENTIONS LÉGALES",
                 "Lire la suite", "Iniciar sesión", "Leer más »"]
    lines = spark.createDataFrame([(line,) for line in clean + furniture], "line string")
    assert [r.line for r in lines.filter(line_rules.line_passes(F.col("line"))).collect()] == clean


def test_tokens_within_spans():
    # Tokens "aé", "日", "bc" and "d" of 3, 3, 2 and 1 bytes.
    sizes = np.array([3, 3, 2, 1])

    def mask(*spans):
        return packing.tokens_within("aé日bcd", sizes, [{"start": s, "length": n} for s, n in spans]).tolist()

    assert mask() == [0, 0, 0, 0] and mask((0, 0)) == [0, 0, 0, 0]
    assert mask((1, 1)) == [1, 0, 0, 0] and mask((2, 2)) == [0, 1, 1, 0]
    assert mask((4, 1), (0, 1)) == [1, 0, 1, 0] and mask((0, 99), (2, 1)) == [1, 1, 1, 1] and mask((50, 9)) == [0] * 4


def test_loss_limit_closes_sequences_with_room_for_tokens(spark):
    # Made-up chats: a question of many words, an answer of few.
    draw = random.Random(3)
    turns = [(chat, turn, role, " ".join(draw.choices("red green blue".split(), k=size)))
             for chat in range(40) for turn, role, size in ((0, "user", 20), (1, "assistant", 6))]
    chats = chat_log.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    loss = {(row.conv_id, n) for row in chats.collect() for n in range(200)
            if any(s.start <= n < s.start + s.length for s in row.loss_spans)}
    texts = {row.conv_id: row.formatted for row in chats.collect()}
    sizes = {number: len(token) for token, number in bpe.parse_ranks(bpe.read_vocabulary()).items()}

    def sequences(**limits):
        tokens, bearing = {}, {}
        rows = packing.pack_documents(chats.coalesce(1), bpe.read_vocabulary(), "conv_id", "formatted", 256,
                                      loss_spans="loss_spans", **limits).collect()
        ids = {chat: np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(rows, key=lambda r: r.start)
                                     if r.doc_id == chat])[:-1] for chat in texts}
        ends = {chat: np.cumsum([sizes[i] for i in found]) for chat, found in ids.items()}
        for row in rows:
            tokens[row.sequence_id] = tokens.get(row.sequence_id, 0) + row.length
            for n in range(row.start, min(row.start + row.length, len(ends[row.doc_id]))):
                held = range(ends[row.doc_id][n] - sizes[ids[row.doc_id][n]], ends[row.doc_id][n])
                bearing[row.sequence_id] = bearing.get(row.sequence_id, 0) + any((row.doc_id, b) in loss for b in held)
        return tokens, bearing

    tokens, bearing = sequences()
    assert 256 in tokens.values() and max(bearing.values()) > 12
    limited, bearing = sequences(max_loss=12)
    assert sum(limited.values()) == sum(tokens.values())
    closed = [n for n in limited if limited[n] < 256 and bearing[n] == 12 and n < max(limited)]
    assert max(bearing.values()) == 12 and closed


def test_numbers_within_groups_keep_columns_of_any_name(spark):
    names = ["g", "part", "row", "_part", "_row", "within", "start", "size", "slot"]
    rows = spark.createDataFrame([(n % 3 or None, *[n] * 8) for n in range(50)], ", ".join(f"{n} int" for n in names))
    got = sharding.number_within(rows.repartition(5), "g").collect()
    assert sorted(r.row for r in got) == list(range(50)) and all(len({*r[1:8]}) == 1 for r in got)
    for group in (None, 1, 2):
        slots = sorted(r.slot for r in got if r.g == group)
        assert slots == list(range(len(slots)))


def test_tied_turns_go_by_role_and_text(spark):
    turns = [(1, 2, "user", "b"), (1, 2, "user", "a"), (1, 2, "assistant", "z"), (1, None, "user", "first")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = chat_log.render(frame).select(chat_log.read_back(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in read] == [("user", "first"), ("assistant", "z"), ("user", "a"), ("user", "b")]
