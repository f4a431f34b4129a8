"""A skip-chain conditional random field over the number-like tokens of documents.

Every token with a digit or an at sign is a node.  Neighbours in the text share a potential, and so do
a token and the next one in the document with the same letters and digits (three or more), or the same last digits, however far
apart.  Weights maximise the pseudo-likelihood of known labels; labels are read from the beliefs of
loopy message passing, which makes repeated mentions agree.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np

FEATURES = 1 << 12
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")
_BEFORE = re.compile(r"(\S*)\s*$")


@dataclass
class Graph:
    """Nodes of several documents: document, place, features; and edges between nodes, neighbours first."""

    owner: np.ndarray
    places: np.ndarray
    features: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _shape(match: re.Match) -> str:
    text = match[0]
    return f"{'d' if text[0].isdigit() else 'a'}{min(len(text), 9)}"


def _described(text: str, token: str, start: int, end: int) -> list[int]:
    core = token.strip(".,;:!?()[]<>\"'#$%&*|")
    digits = sum(map(str.isdigit, core))
    before = _BEFORE.search(text, max(0, start - 24), start)[1].lower()
    facts = [f"shape {_RUN.sub(_shape, core[:40])}", f"digits {min(digits, 20)}", f"length {min(len(core), 24)}", f"before {before[-12:]}", f"at {core.count('@')}",
             f"dots {min(core.count('.'), 4)}", f"plus {core[:1] == '+'}", f"dashes {min(core.count('-'), 3)}", f"letters {min(len(core) - digits, 9)}", "any"]
    return [zlib.crc32(fact.encode()) % FEATURES for fact in facts]


def graph(texts: list[str]) -> Graph:
    owner, places, facts, near, far = [], [], [], [], []
    for k, text in enumerate(texts):
        last_end, seen = -9, {}
        for match in _TOKEN.finditer(text):
            node, (start, end) = len(owner), match.span()
            owner.append(k)
            places.append((start, end))
            facts.append(_described(text, match[0], start, end))
            if start - last_end <= 1:
                near.append((node - 1, node))
            last_end = end
            letters = "".join(_RUN.findall(match[0])).lower()
            digits = "".join(c for c in letters if c.isdigit())
            if len(letters) < 3:
                continue  # too short to mean the same again
            linked = {other for key in (letters, digits[-7:] if len(digits) >= 7 else letters) if (other := seen.get(key)) is not None}
            far += [(other, node) for other in linked]
            seen[letters] = node
            if len(digits) >= 7:
                seen[digits[-7:]] = node

    def pair(edges: list[tuple[int, int]]) -> np.ndarray:
        return np.array(edges, np.int64).reshape(-1, 2)

    return Graph(np.array(owner, np.int64), pair(places), np.array(facts, np.int64) if facts else np.zeros((0, 1), np.int64), pair(near), pair(far))


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


@dataclass
class SkipChain:
    """Weights of features by label, and of label pairs on near and far edges."""

    facts: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def fit(cls, nodes: Graph, truth: np.ndarray, labels: int, steps: int = 200, rate: float = 0.3, decay: float = 1e-4) -> SkipChain:
        weights = [np.zeros((FEATURES, labels)), np.zeros((labels, labels)), np.zeros((labels, labels))]
        squares = [np.full_like(w, 1e-6) for w in weights]
        known, count = np.eye(labels)[truth], max(len(truth), 1)
        for _ in range(steps if len(truth) else 0):
            facts, near, far = weights
            scores = facts[nodes.features].sum(1)
            for edges, pair in ((nodes.near, near), (nodes.far, far)):
                np.add.at(scores, edges[:, 1], pair[truth[edges[:, 0]]])
                np.add.at(scores, edges[:, 0], pair.T[truth[edges[:, 1]]])
            error = (known - _softmax(scores)) / count
            slope = np.zeros_like(facts)
            for column in nodes.features.T:
                np.add.at(slope, column, error)
            slopes = [slope]
            for edges in (nodes.near, nodes.far):
                a, b = edges.T
                slopes.append(known[a].T @ error[b] + error[a].T @ known[b])
            for weight, square, change in zip(weights, squares, slopes):
                change -= decay * weight
                square += change**2
                weight += rate * change / np.sqrt(square)
        weights[2] = (weights[2] + weights[2].T) / 2
        return cls(*weights)

    def beliefs(self, nodes: Graph, rounds: int = 12, damping: float = 0.3) -> np.ndarray:
        """Each node's share for each label after passing messages along all edges both ways."""
        scores = self.facts[nodes.features].sum(1)
        if not len(scores):
            return scores
        source = np.concatenate([nodes.near[:, 0], nodes.near[:, 1], nodes.far[:, 0], nodes.far[:, 1]])
        target = np.concatenate([nodes.near[:, 1], nodes.near[:, 0], nodes.far[:, 1], nodes.far[:, 0]])
        pairs = np.exp(np.repeat(np.stack([self.near, self.near.T, self.far, self.far.T]), [len(nodes.near)] * 2 + [len(nodes.far)] * 2, 0))
        back = np.concatenate([len(nodes.near) + np.arange(len(nodes.near)), np.arange(len(nodes.near)),
                               2 * len(nodes.near) + len(nodes.far) + np.arange(len(nodes.far)), 2 * len(nodes.near) + np.arange(len(nodes.far))])
        messages = np.zeros((len(source), scores.shape[1]))
        for _ in range(rounds if len(source) else 0):
            total = scores.copy()
            np.add.at(total, target, messages)
            sent = np.log(np.einsum("el,elm->em", _softmax(total[source] - messages[back]), pairs) + 1e-300)
            messages = damping * messages + (1 - damping) * (sent - sent.max(1, keepdims=True))
        np.add.at(scores, target, messages)
        return _softmax(scores)
