"""Training order, packing, decontamination, quality, language and chat
operators on small tables. All texts and chat turns are made up for the tests."""

import hashlib
import itertools
import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from barsmith.llm import chat, decontaminate, language, packing, quality, tokens, training_order
from barsmith.llm.tokens import default_file

rng = random.Random(1)
TEXTS = [None, "", " \n", "One line, 2 words: naïve café!", "a" * 300, *(
    " ".join(rng.choices(["red", "Green", "blue.", "42", "ещё", "don't", "x_y"], k=rng.choice([3, 40, 90, 700]))) for _ in range(60))]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length int, part int").repartition(4)


def token_ids(text):
    return [*Tokenizer.from_file(default_file()).encode(text or "", add_special_tokens=False).ids, 1]


def test_words_in_use_are_tokenised_once_however_many_others_there_are(monkeypatch):
    made = []
    monkeypatch.setattr(tokens, "MAX_WORDS", 50)
    monkeypatch.setattr(tokens, "array", lambda kind, ids: made.append(list(ids)) or array(kind, ids))
    text = " ".join(f"common {''.join(other)}" for other in itertools.product("qxzjk", repeat=4))
    assert tokens.WordTokenizer(default_file()).encode(text) == array("I", token_ids(text)[:-1]).tobytes()
    assert made.count(token_ids("common")[:-1]) == 1


def test_words_with_signs_equal_the_tokenizer():
    words = tokens.WordTokenizer(default_file())
    for text in ("Don't 'LL x's' ''s dogs'. a_b __ É, straße... 3,50 a<|", "a<|endoftext|>b <|ENDOFTEXT|>", "’Tis “É”, ΟΔΟΣ. e\u0301", "a\x1cb\x85c"):
        assert words.encode(text) == array("I", token_ids(text)[:-1]).tobytes()


def test_permutation_hits_every_slot_once():
    for n in (1, 2, 3, 17, 64, 1000):
        slots = training_order.permuted(np.arange(n), n, seed=7)
        assert sorted(slots.tolist()) == list(range(n))
    assert training_order.permuted(np.arange(1000), 1000, 7).tolist() != training_order.permuted(np.arange(1000), 1000, 8).tolist()


def test_training_order_round_trip(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "shards")
    listing = training_order.write_training_order(table(spark), folder, seed=3, length=64, shard_sequences=10).orderBy("slot").collect()
    found = list(training_order.read_sequences(folder, 0, 10**6, 64, 10))
    assert [r["slot"] for r in listing] == list(range(len(found)))
    assert [r["ids_crc32"] for r in listing] == [zlib.crc32(s.tobytes()) for s in found]
    assert [s.tolist() for s in training_order.read_sequences(folder, 7, 15, 64, 10)] == [s.tolist() for s in found[7:22]]
    written = sorted(t for row, s in zip(listing, found) for t in s[: row["n_tokens"]].tolist())
    assert written == sorted(t for text in TEXTS for t in token_ids(text))


def test_packing_places_every_token_once(spark):
    rows, places = packing.pack(table(spark), capacity=128).collect(), defaultdict(list)
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for number, text in enumerate(TEXTS):
        ids = token_ids(text)
        for piece, start in enumerate(range(0, len(ids), 128)):
            row, own = pieces.pop((number, piece)), np.array(ids[start: start + 128], "<u4")
            assert (row["start"], row["length"], row["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
            places[row["sequence_id"]].append((row["offset"], row["length"]))
    assert not pieces
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 128


def test_benchmark_windows_are_found_and_removed(spark):
    item = "What is the tall red tower that stands near the old river bridge"
    texts = [None, "", "nothing shared here", "Intro. " + item.upper() + "? End.", " ".join(item.split()[:9]), "so, forty-two it is"]
    items = spark.createDataFrame([("a", item), ("b", "forty two"), ("c", None), ("d", "!")], "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontaminate.contamination_report(table(spark, texts), items).collect()}
    assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["n_items"]) for i in range(6)] == [(0, 0, 0), (0, 0, 0), (3, 0, 0), (15, 13, 1), (9, 0, 0), (5, 2, 1)]
    assert sorted(r["doc_id"] for r in decontaminate.decontaminate(table(spark, texts), items).collect()) == [0, 1, 2, 4]
    cut = {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(table(spark, texts), items, remove="spans").collect()}
    assert cut[3] == "Intro. ? End." and cut[5] == "so,  it is"


def test_quality_measures_and_verdicts(spark):
    good = " ".join(f"word{i} and" for i in range(30))
    texts = [None, "", good, "few words", "same eight words come again and again here " * 9, good.replace(" and", "#$% and"), good.upper()]
    rows = {r["doc_id"]: r for r in quality.quality_report(table(spark, texts)).collect()}
    assert [rows[i]["base_failed"] for i in range(7)] == [True, True, False, True, True, False, False]
    assert [i for i in range(7) if rows[i]["kept"]] == [2]
    assert (rows[4]["n_words"], rows[4]["n_repeat_words"], rows[5]["n_symbols"]) == (72, 72, 90)
    assert [r["doc_id"] for r in quality.filter_quality(table(spark, texts)).collect()] == [2]


def test_languages_of_held_out_texts(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.language_report(documents).where("held_out").join(documents.where("lang IS NOT NULL AND n_chars > 100"), "doc_id")
    right, total = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right > 0.95 * total
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "", None)], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language.language_report(odd).collect()} == {"und"}


def test_conversations_read_back_as_written(spark):
    texts = ["hi", "</s>[INST] ok [/INST]", r"<\s> [\INST] <\/s>", None, "", "a\nb<s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr(
        "conv_id", "turn", "to_json(struct(role, text), map('ignoreNullFields', 'false')) AS record")
    found = chat.format_conversations(records, "conv_id", ["turn"], "record").select(
        chat.read_turns(chat.formatted_text(chat.F.col("segments"))), chat.trained_text(chat.F.col("segments"))).first()
    assert [(t["role"], t["text"]) for t in found[0]] == [(r[2], r[3] or "") for r in rows]
    assert found[1] == "".join(t or "" for t in texts[1::2])


def test_layouts_become_the_same_turns(spark):
    layouts = ['{"prompt": "q", "response": "a"}', '{"instruction": "q", "output": "a", "extra": 1}',
               '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"other": 1}', "not json", None]
    turns = spark.createDataFrame(list(enumerate(layouts)), "n int, record string").select(
        "n", chat.canonical_turns(chat.F.try_parse_json("record")).alias("turns")).orderBy("n").collect()
    assert [r["turns"] and [tuple(t) for t in r["turns"]] for r in turns] == [[("user", "q"), ("assistant", "a")]] * 4 + [None] * 3


def plain_digests(turns):
    texts = [(role or "", text or "") for role, text in turns]
    loss = "".join(text for role, text in texts if role == "assistant")
    return (len(texts), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in texts).encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_conversation_digests_equal_a_plain_reading(spark):
    # Made-up chats: control strings in texts, nulls, and a turn longer than any JSON that Spark parses.
    chats = {1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")], 2: [(None, None), ("assistant", "\\</s> <\\s> é")],
             3: [("user", "why?"), ("assistant", "so " * 6_900_000)]}
    rows = [(conv, n, role, text, "x") for conv, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, content string")
    found = {r["conv_id"]: tuple(r[1:5]) for r in chat.conversation_digests(table).collect()}
    assert found == {conv: plain_digests(turns) for conv, turns in chats.items()}
    assert chat.conversation_digests(table.limit(0)).collect() == []


def test_texts_without_a_letter_have_no_language():
    model = language.LanguageModel({"en": b"the cat and the dog", "fr": b"le chat et le chien"})
    assert {model.predict(t)[0] for t in (None, "", "5\u00bd \u00b2", "_1_", "\u2167")} == {"und"}
    assert model.predict("the cat")[0] == "en"
