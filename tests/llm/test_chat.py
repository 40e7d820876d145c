"""Chat formatting and its exact way back."""

import hashlib

from pyspark.sql import functions as F

from keelson.llm import chat


def test_round_trip_with_control_strings(spark):
    # Made-up turns: control strings, backslashes and empty texts inside.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "a <\\| b <|im_sep|>"),
            (1, 2, "assistant", "second <"), (1, 3, "assistant", "\\ third"), (1, 4, "user", None),
            (2, 1, "assistant", ""), (2, 0, None, "hi\n"), (2, None, "user", "last"), (2, 1, "assistant", ""),
            (3, 0, "odd\n<|role|>", "<<|<\\<"), (None, 0, "assistant", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, turns int")
    out = {r["conv_id"]: r for r in chat.format_conversations(turns).select(
        "*", chat.read_turns(F.col("formatted")).alias("back"),
        chat.loss_text(F.col("segments")).alias("loss")).collect()}
    for conv_id in (1, 2, 3, None):
        own = sorted((r for r in rows if r[0] == conv_id),
                     key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))
        assert [tuple(t) for t in out[conv_id]["back"]] == [(r[2] or "", r[3] or "") for r in own]
        assert out[conv_id]["loss"] == "".join(r[3] for r in own if r[2] == "assistant")
        assert "".join(s["text"] for s in out[conv_id]["segments"]) == out[conv_id]["formatted"]
    assert out[1]["formatted"].count(chat.START) == 3  # adjacent assistant turns are one block
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_corpus_digests(spark, mid_dir):
    turns = spark.read.parquet(f"{mid_dir}/conversations.parquet")
    by_conv = {}
    for r in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        by_conv.setdefault(r["conv_id"], []).append((r["role"], r["text"] or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    out = chat.digests(turns).collect()
    assert len(out) == len(by_conv)
    for r in out:
        own = by_conv[r["conv_id"]]
        loss = "".join(t for role, t in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["loss_chars"] == len(loss) and r["loss_sha256"] == sha(loss)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{t}\n" for role, t in own))
