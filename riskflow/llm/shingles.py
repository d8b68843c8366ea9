"""Sets of word shingles of whole texts, as 64-bit hashes, and SuperMinHash signatures of such sets."""

from __future__ import annotations

import numpy as np

from riskflow.llm.blocks import CODES, MULTIPLIER, Block, Powers, Rolling, mix, within

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
PERMUTED_CELLS = 1 << 22


def shingle_sets(block: Block, powers: Powers, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block and the document of each, sorted by document.

    A shingle is n consecutive words with A to Z in lower case. A text with fewer words has its whole sequence of
    words as one shingle, a text without words none.
    """
    starts, ends, docs = block.words()
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = Rolling(Rolling(CODES[LOWER[block.data]], powers).of(starts, ends), powers)
    counts = np.bincount(docs, minlength=block.docs)
    heads = np.cumsum(counts) - counts
    first = np.arange(len(starts))
    last = np.minimum(first + n, (heads + counts)[docs])
    whole = (last - first == n) | (first == heads[docs])
    hashes, docs = words.of(first[whole], last[whole]), docs[whole]
    # one sort for all documents: keys are unique to a hash and its document
    _, distinct = np.unique(within(hashes, docs), return_index=True)
    distinct.sort()
    return hashes[distinct], docs[distinct]


def superminhash(hashes: np.ndarray, docs: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of `size` values for each document; documents without elements get ones.

    Each element visits the slots in an order of its own, a random permutation, and offers its j-th slot a rank in
    [j, j + 1). A slot keeps the lowest rank. Since later steps offer higher ranks, a document is done as soon as all
    of its slots are taken. Ranks are kept in 32 bits, the step in the upper part.
    """
    signature = np.full(n_docs * size, np.iinfo(np.uint64).max, np.uint64)
    cells = max(1, PERMUTED_CELLS // size)
    # some elements at a time, so that their permutations stay small; those of a long document come in several parts
    for at in range(0, len(hashes), cells):
        part, owner = hashes[at : at + cells], docs[at : at + cells]
        low, high = owner[0], owner[-1] + 1
        order = np.tile(np.arange(size, dtype=np.uint16), (len(part), 1))
        step = 0
        while len(part) and step < size:
            random = mix(part + np.uint64((step + 1) * MULTIPLIER % 2**64))
            choice = step + ((random >> np.uint64(32)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
            rows = np.arange(len(part))
            slot = order[rows, choice]
            order[rows, choice] = order[:, step]
            rank = np.uint64(step << 32) | (random & np.uint64(0xFFFFFFFF))
            np.minimum.at(signature, owner * size + slot, rank)
            taken = signature[low * size : high * size].reshape(-1, size) < np.uint64((step + 1) << 32)
            more = ~taken.all(1)[owner - low]
            if not more.all():
                part, owner, order = part[more], owner[more], order[more]
            step += 1
    return signature.reshape(n_docs, size)
