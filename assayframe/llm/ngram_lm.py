"""Scoring documents with a word-pair language model by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair
occurs for the first word, how often the second word occurs at all, and an equal
share for every known word and one unknown word.  The mixture weights depend on
how often the first word was seen.  They are learned by expectation-maximisation
on tuning documents whose own counts are deleted from the estimates.

Texts are dealt into blocks of bounded size.  A block asks for the counts of its
distinct words and pairs, sorted and cut into shards by hash; a shard adds up what
all blocks have and answers each in the order it asked, so the answers need no
keys and no vocabulary is ever sent to every task.

Defined cases: every text ends with an end mark, which is a token and also the
context of first words, so a NULL or empty text is one token; words unseen in
training share the unknown word's probability; without training documents all
words are unknown; repeated rows count and are scored each; rows for which
``training`` is NULL, such as those with NULL ids, are scored but teach nothing; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.llm.words import combine, hashed, split_words
from assayframe.session import work_dir

BLOCK_CHARS = 8_000_000
SHARD_CHARS = 16_000_000
WORDS, PAIRS = 0, 1
#: Context frequencies are grouped by powers of two.
BUCKETS = 64
#: What tuning tokens are counted by, with the types of the columns.
CELL = {"bucket": "int", "after_class": "int", "alone_class": "int"}
_END = hashed([b""])


class BlockTokens:
    """The tokens of a block's documents, one after another, and their distinct words and pairs."""

    def __init__(self, texts: pd.Series) -> None:
        split = [split_words(t) for t in texts]
        self.lengths = np.array([len(words) + 1 for words in split])
        tokens = np.empty(self.lengths.sum(), np.uint64)
        ends = np.cumsum(self.lengths) - 1
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[ends], tokens[inner] = _END, hashed([w for words in split for w in words])
        self.words, self.word = np.unique(tokens, return_inverse=True)
        end = np.searchsorted(self.words, _END)
        self.context = np.concatenate([end, self.word[:-1]])
        self.pairs, self.pair = np.unique(combine(self.words[self.context], tokens), return_inverse=True)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where sorted hashes pass from one shard to the next."""
    firsts = np.array([shard * 2**64 // shards for shard in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def ask(block: pd.DataFrame, shards: int) -> pd.DataFrame:
    """A block's distinct words and pairs with their counts in training documents, by shard."""
    tokens = BlockTokens(block["text"])
    learned = np.repeat(block["training"].to_numpy(), tokens.lengths).astype(np.float64)
    rows = []
    for kind, keys, place in ((WORDS, tokens.words, tokens.word), (PAIRS, tokens.pairs, tokens.pair)):
        counts = np.bincount(place, learned, len(keys)).astype(np.int32)
        edges = shard_edges(keys, shards)
        rows += [(shard, kind, block["block"].iat[0], keys[a:b].view(np.int64), counts[a:b])
                 for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pd.DataFrame(rows, columns=["shard", "kind", "block", "keys", "counts"])


def answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one shard's keys for each block that asked, in its order.

    Tuning blocks, which have odd numbers, also get the counts without tuning
    documents.  A row with NULL block has the number of distinct and of all tokens.
    """
    sizes = asked["keys"].map(len).to_numpy()
    _, place = np.unique(np.concatenate(asked["keys"].to_list()), return_inverse=True)
    counts = np.concatenate(asked["counts"].to_list()).astype(np.float64)
    tuning = np.repeat(asked["block"].to_numpy() % 2, sizes)
    total = np.bincount(place, counts).astype(np.int64)
    kept = total - np.bincount(place, counts * tuning).astype(np.int64)
    ends = np.cumsum(sizes)
    rows = [(block, total[place[end - size:end]], kept[place[end - size:end]] if block % 2 else np.empty(0, np.int64))
            for block, size, end in zip(asked["block"], sizes, ends, strict=True)]
    rows.append((None, np.array([(total > 0).sum(), total.sum()]), np.empty(0, np.int64)))
    found = pd.DataFrame(rows, columns=["block", "counts", "kept"]).astype({"block": "Int64"})
    return found.assign(shard=asked["shard"].iat[0], kind=asked["kind"].iat[0])


class Estimates:
    """The mixed estimates of every token of a block."""

    def __init__(self, tokens: BlockTokens, answers: pd.DataFrame, column: str, all_tokens: int) -> None:
        answers = answers.sort_values(["kind", "shard"])
        words, pairs = (np.concatenate(answers.loc[answers["kind"] == kind, column].to_list()) for kind in (WORDS, PAIRS))
        self.count = words[tokens.word]
        context = words[tokens.context]
        self.bucket = np.frexp(context.astype(np.float64))[1]  # 0 for unseen contexts
        self.after = pairs[tokens.pair] / np.maximum(context, 1)
        self.alone = self.count / max(all_tokens, 1)


def tuning_counts(block: pd.DataFrame, answers: pd.DataFrame, all_tokens: int) -> pd.DataFrame:
    """Tokens of a tuning block counted by context bucket and size classes of both estimates."""
    found = Estimates(BlockTokens(block["text"]), answers, "kept", all_tokens)
    cells = pd.DataFrame({"bucket": found.bucket, "after_class": np.frexp(found.after)[1],
                          "alone_class": np.frexp(found.alone)[1], "after": found.after, "alone": found.alone})
    return cells.groupby([*CELL]).agg(n=("after", "size"), after=("after", "sum"), alone=("alone", "sum")).reset_index()


def learn_weights(cells: pd.DataFrame, distinct: int, turns: int = 50) -> np.ndarray:
    """Weights of the three estimates per context bucket, by expectation-maximisation.

    One pseudo-token per estimate keeps every weight above zero.  The pair
    estimate has no weight after unseen contexts.
    """
    weights = np.full((BUCKETS + 1, 3), 1 / 3)
    weights[0] = 0, 1 / 2, 1 / 2
    n, bucket = cells["n"].to_numpy(np.float64), cells["bucket"].to_numpy(np.int64)
    estimates = np.stack([cells["after"] / n, cells["alone"] / n, np.full(len(n), 1 / (distinct + 1))], 1)
    for _ in range(turns):
        shares = weights[bucket] * estimates
        shares *= (n / shares.sum(1))[:, None]
        sums = np.ones_like(weights)
        np.add.at(sums, bucket, shares)
        sums[0, 0] = 0
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score(block: pd.DataFrame, answers: pd.DataFrame, weights: np.ndarray, all_tokens: int, distinct: int) -> pd.DataFrame:
    tokens = BlockTokens(block["text"])
    found = Estimates(tokens, answers, "counts", all_tokens)
    after, alone, equal = weights[found.bucket].T
    mixed = after * found.after + alone * found.alone + equal / (distinct + 1)
    single = (found.count + 1) / (all_tokens + distinct + 1)
    return pd.DataFrame({"doc_id": block["doc_id"], "n_tokens": tokens.lengths,
                         "n_known": tokens.per_document((found.count > 0).astype(np.int64)), "train_tokens": all_tokens,
                         "base_score": tokens.per_document(np.log10(single)),
                         "score": tokens.per_document(np.log10(mixed))})


def score_documents(docs: DataFrame, training: Column, tuning: Column) -> DataFrame:
    """Log10 probability of every text, with a smoothed single-word score to compare.

    ``training`` marks the documents that the model learns from and ``tuning``
    those of them that choose the mixture weights.  Returns ``(doc_id, n_tokens,
    n_known, train_tokens, base_score, score)``.
    """
    training = F.coalesce(training, F.lit(False))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, shards = chars // BLOCK_CHARS + 1, chars // SHARD_CHARS + 1
    tunes = F.coalesce(training & tuning, F.lit(False)).cast("int")
    dealt = docs.select("doc_id", "text", training.alias("training"),
                        (F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) * 2 + tunes).alias("block"))
    path = work_dir(docs.sparkSession, "counts", uuid.uuid4().hex)
    (dealt.groupBy("block").applyInPandas(lambda rows: ask(rows, shards), "shard int, kind int, block long, keys array<long>, counts array<int>")
     .groupBy("shard", "kind").applyInPandas(answer, "block long, shard int, kind int, counts array<long>, kept array<long>")
     .write.parquet(path))
    answers = docs.sparkSession.read.parquet(path)
    distinct, all_tokens = (answers.filter(f"block is null and kind = {WORDS}")
                            .agg(F.sum(F.get("counts", F.lit(0))), F.sum(F.get("counts", F.lit(1)))).first())
    distinct, all_tokens = distinct or 0, all_tokens or 0

    def met(rows: DataFrame, answered: DataFrame):
        return rows.groupBy("block").cogroup(answered.groupBy("block"))

    cells = (met(dealt.filter("block % 2 = 1"), answers.filter("block % 2 = 1"))
             .applyInPandas(lambda rows, found: tuning_counts(rows, found, all_tokens),
                            ", ".join(f"{name} {kind}" for name, kind in CELL.items())
                            + ", n long, after double, alone double")
             .groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in ("n", "after", "alone")]).toPandas())
    weights = learn_weights(cells, distinct)
    return met(dealt, answers.filter("block is not null").select("block", "kind", "shard", "counts")).applyInPandas(
        lambda rows, found: score(rows, found, weights, all_tokens, distinct),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
