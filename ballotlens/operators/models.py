"""The sentiment-model seam: prompts, hosted-model calls and an offline stand-in.

The hosted model is asked, per post title, for a sentiment score and a chance of
winning in [-1, 1] for every candidate plus one confidence, as JSON. Calls run
in Arrow batches through ``mapInPandas`` with an injected client, created once
per task; the number of partitions bounds how many calls run at once. Replies
are plain text and go through the same extraction and quarantine as stored
replies (:mod:`ballotlens.operators.replies`).

Without a hosted model, :func:`offline_scores` produces the same score keys from
the title with column expressions: cue words near a candidate's name move its
sentiment and winning chance, and confidence reflects whether any candidate is
named at all.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.operators.classify import alias_hits

Candidate = tuple[str, list[str], list[str]]

# Posts asked together; if one call fails, so many are repeated at most.
GROUP_CALLS = 20

# Cue words of the offline scorer (lower case).
POSITIVE = ["wins", "won", "leads", "surges", "gains", "praised", "backs", "strong", "support", "rally"]
NEGATIVE = ["loses", "lost", "trails", "slams", "falls", "scandal", "rejects", "weak", "attack", "drops"]
WINNING = ["wins", "won", "leads", "surges", "gains", "ahead", "poll"]
LOSING = ["loses", "lost", "trails", "falls", "behind", "drops", "concedes"]


def prompt(title: Column, candidates: list[Candidate]) -> Column:
    """The request sent to the sentiment model for one title (a null title reads as empty)."""
    labels = ", ".join(c[0] for c in candidates)
    keys = ", ".join(k for c in candidates for k in c[2])
    head = ("You will read the title of a forum post. Judge it for each of these candidates: " + labels + ". "
            "First, how it speaks of the candidate: 1 is full praise, 0 neither praise nor blame, -1 open hostility. "
            "Second, what it suggests about the election: 1 means the candidate is sure to win, -1 sure to lose. "
            "Answer with one JSON object and no other text. Its keys are " + keys + " and confidence; "
            "confidence is your certainty, from 0 to 1.\n\nText: ")
    return F.concat(F.lit(head), F.coalesce(title, F.lit("")))


def _cue_count(text: Column, words: list[str]) -> Column:
    pattern = r"(?i)(?<![\p{L}\p{Nd}])(?:" + "|".join(re.escape(w) for w in words) + r")(?![\p{L}\p{Nd}])"
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0)).cast("double")


def _balance(pos: Column, neg: Column) -> Column:
    return F.when(pos + neg > 0, (pos - neg) / (pos + neg)).otherwise(F.lit(0.0))


def offline_scores(title: Column, candidates: list[Candidate]) -> Column:
    """``map<string,double>`` with every metric key and confidence, from the title alone.

    A candidate's sentiment key gets the title's cue balance when the candidate is
    named, else 0; a key ending in ``_winning`` gets the win/lose cue balance.
    Confidence is 0.9 when exactly one candidate is named, 0.6 when several are,
    and 0.3 when none is.
    """
    t = F.coalesce(title, F.lit(""))
    tone = _balance(_cue_count(t, POSITIVE), _cue_count(t, NEGATIVE))
    race = _balance(_cue_count(t, WINNING), _cue_count(t, LOSING))
    named = []
    entries = []
    for label, aliases, keys in candidates:
        hit = alias_hits(t, aliases) > 0
        named.append(F.when(hit, 1).otherwise(0))
        for k in keys:
            value = race if k.endswith("_winning") else tone
            entries += [F.lit(k), F.when(hit, value).otherwise(F.lit(0.0))]
    n_named = sum(named[1:], named[0]) if named else F.lit(0)
    confidence = F.when(n_named == 1, 0.9).when(n_named > 1, 0.6).otherwise(0.3)
    return F.create_map(*entries, F.lit("confidence"), confidence.cast("double"))


def offline_client(candidates: list[Candidate]) -> Callable[[], Callable[[list[str]], list[str]]]:
    """Factory of a deterministic stand-in for the hosted model.

    It reads the title back out of each prompt and answers with the offline
    scores as a JSON object, so the hosted-model path can run end to end without
    a network.
    """
    def tone(text: str, pos: list[str], neg: list[str]) -> float:
        words = re.findall(r"\w+", text.lower())
        p = sum(w in pos for w in words)
        n = sum(w in neg for w in words)
        return 0.0 if p + n == 0 else (p - n) / (p + n)

    def factory():
        patterns = {label: re.compile(r"(?<![^\W_])(?:" + "|".join(
            re.escape(a) for a in sorted(aliases, key=len, reverse=True)) + r")(?![^\W_])")
            for label, aliases, _ in candidates}

        def client(prompts: list[str]) -> list[str]:
            replies = []
            for p in prompts:
                title = p.split("\n\nText: ", 1)[-1]
                hits = {label: bool(patterns[label].search(title)) for label in patterns}
                out = {}
                for label, _, keys in candidates:
                    for k in keys:
                        v = tone(title, WINNING, LOSING) if k.endswith("_winning") else tone(title, POSITIVE, NEGATIVE)
                        out[k] = round(v, 6) if hits[label] else 0.0
                n = sum(hits.values())
                out["confidence"] = 0.9 if n == 1 else (0.6 if n > 1 else 0.3)
                replies.append(json.dumps(out))
            return replies
        return client

    return factory


def call_model(prompts: DataFrame, client_factory: Callable[[], Callable[[list[str]], list[str]]],
               concurrency: int | None = None) -> DataFrame:
    """Replies of the hosted model: input ``msg_id, prompt``; output ``msg_id, prompt, reply``.

    ``concurrency`` caps the number of partitions, hence of simultaneous callers.
    Posts are asked in small groups. When the calls of a group fail, its posts are asked one
    by one, so that only posts whose own call fails get a null reply and few calls are repeated.
    """
    if concurrency:
        prompts = prompts.repartition(concurrency)

    def ask(client, asked: list[str]) -> list[str | None]:
        try:
            return client(asked)
        except Exception:
            return [None] if len(asked) == 1 else [ask(client, [p])[0] for p in asked]

    def run(batches):
        client = client_factory()
        for pdf in batches:
            asked = pdf["prompt"].fillna("").tolist()
            replies = [reply for k in range(0, len(asked), GROUP_CALLS) for reply in ask(client, asked[k: k + GROUP_CALLS])]
            yield pd.DataFrame({"msg_id": pdf["msg_id"], "prompt": pdf["prompt"], "reply": replies})

    return prompts.mapInPandas(run, "msg_id long, prompt string, reply string")
