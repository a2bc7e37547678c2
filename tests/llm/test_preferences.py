"""Preference pairs; the conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from fundscope.llm.preferences import format_preferences, preference_pairs

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def joined(df):
    texts, trained = defaultdict(str), defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.message)):
        texts[r.pair, r.part] += r.text
        if r.loss_end:
            trained[r.pair, r.part].append(r.text[r.loss_start:r.loss_end])
    return dict(texts), dict(trained)


def test_prompt_is_shared_once_and_replies_are_masked(spark):
    start = [(1, 0, "system", "Be brief", "x"), (1, 1, "user", "Hi", "x")]
    chosen = [*start, start[1], (1, 2, "assistant", "Hello", "x"), (1, 3, "user", "Bye", "x"), (2, 0, "user", "Same", "x"), (3, None, None, None, None)]
    rejected = [*start, (1, 2, "assistant", "Go away", "x"), (2, 0, "user", "Same", "x"), (4, 0, "assistant", "Alone", "x")]
    texts, trained = joined(format_preferences(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)))
    assert texts == {
        (1, "prompt"): "<|system|>\nBe brief<|end|>\n<|user|>\nHi<|end|>\n",
        (1, "chosen"): "<|assistant|>\nHello<|end|>\n<|user|>\nBye<|end|>\n",
        (1, "rejected"): "<|assistant|>\nGo away<|end|>\n",
        (2, "prompt"): "<|user|>\nSame<|end|>\n",
        (3, "chosen"): "<|>\n<|end|>\n".replace("<|>", "<||>"),
        (4, "rejected"): "<|assistant|>\nAlone<|end|>\n"}
    assert trained == {(1, "chosen"): ["Hello<|end|>\n"], (1, "rejected"): ["Go away<|end|>\n"], (4, "rejected"): ["Alone<|end|>\n"]}


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert format_preferences(none, none).count() == preference_pairs(none, none).count() == 0


def plain_pair(chosen, rejected):
    """The shared start and both endings, rendered, with the spans that loss is taken on."""
    shared = 0
    while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
        shared += 1

    def render(turns):
        text, spans = "", []
        for role, said in turns:
            head, body = f"<|{role}|>\n", f"{said}<|end|>\n"
            if role == "assistant":
                spans.append((len(text) + len(head), len(text) + len(head) + len(body)))
            text += head + body
        return text, spans

    (good, good_spans), (bad, bad_spans) = render(chosen[shared:]), render(rejected[shared:])
    return render(chosen[:shared])[0], good, bad, good_spans, bad_spans


def test_pairs_match_plain_rendering(spark):
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "Hi", "é 😀", "Bye\n"]))
    pairs = {}
    for i in range(40):
        start = [turn() for _ in range(rng.randint(0, 4))]
        pairs[i] = [start + [turn() for _ in range(rng.randint(0, 4))] for _ in range(2)]
    frames = [spark.createDataFrame([(i, k, role, said, "x") for i, pair in pairs.items() for k, (role, said) in enumerate(pair[side])], SCHEMA)
              for side in (0, 1)]
    want = {i: plain_pair(*pair) for i, pair in pairs.items() if pair[0] != pair[1]}
    for turns in (1000, 2):
        found = {i: ["", "", "", [], []] for i in want}
        rows = preference_pairs(*frames, turns=turns).orderBy("pair", "piece").collect()
        assert turns == 2 or len(rows) == len(want) and all(r.piece == 0 for r in rows)
        for r in rows:
            whole = found[r.pair]
            for at, (text, loss) in enumerate(((r.chosen, r.chosen_loss), (r.rejected, r.rejected_loss)), 1):
                whole[at + 2] += [(len(whole[at]) + s.start, len(whole[at]) + s.end) for s in loss]
                whole[at] += text
            whole[0] += r.prompt
        assert {i: tuple(whole) for i, whole in found.items()} == want
