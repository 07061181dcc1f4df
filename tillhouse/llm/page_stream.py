"""Represent a batch of one host's pages as a single word stream, and remove boilerplate using repeated n-grams."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.html_blocks import Zone
from tillhouse.llm.suffix_array import find_shared_runs
from tillhouse.llm.workers import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a run of at least `run_words` words shared by a host's pages as boilerplate.

    template  Appears on at least `template_share` of the pages, with a minimum of two. Inside a marked
              article, this applies only if the host has at least `marked_pages` pages.
    rotating  Appears outside any marked article on at least `rotating_share` of the pages, with a minimum of
              three, and on at least twice as many as the page's longest block, which duplicate articles share.
    """

    run_words: int = 6
    template_share: float = 0.9
    marked_pages: int = 8
    rotating_share: float = 0.01


def min_page_count(min_share: float, n_pages: int) -> int:
    """Return the number of pages an n-gram must appear on to reach `min_share` of `n_pages`, with a minimum of two."""
    return max(2, math.ceil(min_share * n_pages))


class PageStream:
    """A word stream built from each page's newline-delimited blocks and one `Zone` byte per block."""

    def __init__(
        self, texts: Iterable[bytes], zones: list[bytes], rules: BoilerplateRules
    ):
        self._rules, self.n_pages = rules, len(zones)
        self._blocks = pc.split_pattern(
            pa.array([text or None for text in texts], pa.string()), "\n"
        ).flatten()
        self._block_bounds = lengths_to_offsets(
            [len(page_zones) for page_zones in zones]
        )
        self._zones = np.frombuffer(b"".join(zones), np.uint8)
        words = pc.split_pattern(self._blocks, " ")
        self._words = pc.dictionary_encode(words.flatten())
        self._word_bounds = lengths_to_offsets(words.value_lengths())
        self._pages = np.repeat(
            np.arange(len(zones)), np.diff(self._word_bounds[self._block_bounds])
        )

    def all_runs(self) -> np.ndarray:
        """Return the distinct hashes of all n-grams that do not cross a page boundary."""
        return np.unique(self._run_hashes[self._within_page])

    def repeated_runs(self, min_share: float) -> np.ndarray:
        """Return the hashes of n-grams repeated on at least `min_share` of this stream's pages."""
        min_pages = min_page_count(min_share, self.n_pages)
        return self._run_hashes[
            find_shared_runs(
                self._words.indices.to_numpy(),
                self._pages,
                self._rules.run_words,
                min_pages,
            )
        ]

    def pages_with(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Count the pages in this stream that contain each n-gram."""
        starts, ngram_indices = self._occurrences(ngram_hashes)
        stride = len(self._block_bounds)
        return np.bincount(
            np.unique(ngram_indices * stride + self._pages[starts]) // stride,
            minlength=len(ngram_hashes),
        )

    def main_texts(
        self, ngram_hashes: np.ndarray, ngram_page_counts: np.ndarray, n_host_pages: int
    ) -> Iterator[tuple[str, int]]:
        """Yield each page's main text and boilerplate word count, given host-wide page counts for each n-gram."""
        starts, ngram_indices = self._occurrences(ngram_hashes)
        page_counts = np.ones(len(self._pages), np.int64)
        for offset in range(self._rules.run_words):
            page_counts[starts + offset] = np.maximum(
                page_counts[starts + offset], ngram_page_counts[ngram_indices]
            )

        blocks = self._blocks.to_numpy(zero_copy_only=False)
        for block_start, block_end in zip(
            self._block_bounds[:-1], self._block_bounds[1:], strict=True
        ):
            if block_start == block_end:
                yield "", 0
                continue
            word_start = self._word_bounds[block_start]
            zones = self._zones[block_start:block_end]
            bounds = self._word_bounds[block_start : block_end + 1] - word_start
            is_boilerplate = self._covered(
                page_counts[word_start : word_start + bounds[-1]],
                bounds,
                zones,
                n_host_pages,
            )
            n_boilerplate = np.add.reduceat(is_boilerplate, bounds[:-1], dtype=np.int64)
            content_blocks = []
            for i in np.flatnonzero(zones != Zone.AROUND):
                text = blocks[block_start + i]
                content_blocks.append(
                    self._unique(text, is_boilerplate[bounds[i] : bounds[i + 1]])
                    if n_boilerplate[i]
                    else text
                )
            yield "\n\n".join(filter(None, content_blocks)), int(n_boilerplate.sum())

    def _covered(
        self,
        page_counts: np.ndarray,
        bounds: np.ndarray,
        zones: np.ndarray,
        n_host_pages: int,
    ) -> np.ndarray:
        """Return a page's per-word boilerplate mask, given the highest page count of any n-gram containing each word."""
        rules = self._rules
        word_zones = np.repeat(zones, np.diff(bounds))
        is_template = page_counts >= max(2, rules.template_share * n_host_pages)
        is_rotating = page_counts >= max(3, rules.rotating_share * n_host_pages)
        outer_boilerplate = (word_zones == Zone.AROUND) & (is_template | is_rotating)
        # A page with almost no unique content is a duplicate of the host's other pages, so its text is preserved.
        if Zone.MARKED in zones:
            article_boilerplate = is_template & (word_zones == Zone.MARKED)
            is_duplicate = 2 * np.count_nonzero(article_boilerplate) > np.count_nonzero(
                word_zones == Zone.MARKED
            )
            return (
                outer_boilerplate
                if is_duplicate or n_host_pages < rules.marked_pages
                else outer_boilerplate | article_boilerplate
            )
        n_content_words = np.add.reduceat(
            (word_zones == Zone.UNMARKED) & ~is_template, bounds[:-1], dtype=np.int64
        )
        if (
            n_content_words.max() < rules.run_words
            and not (n_content_words == np.diff(bounds)).any()
        ):
            return outer_boilerplate
        longest_block = slice(*bounds[n_content_words.argmax() :][:2])
        return (
            outer_boilerplate
            | is_template
            | is_rotating
            & (
                page_counts
                >= 2
                * np.median(page_counts[longest_block][~is_template[longest_block]])
            )
        )

    def _unique(self, block: str, is_boilerplate: np.ndarray) -> str:
        """Strip a block's boilerplate, ignoring short overlaps from adjacent blocks and dropping a too-short remainder."""
        content_words = [
            word
            for word, is_flagged in zip(block.split(" "), is_boilerplate, strict=True)
            if not is_flagged
        ]
        if content_words and is_boilerplate.sum() < self._rules.run_words:
            return block
        return (
            " ".join(content_words)
            if len(content_words) >= self._rules.run_words
            else ""
        )

    def _occurrences(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching n-gram and its index in `ngram_hashes`."""
        ngram_indices = (
            pc.index_in(self._run_hashes, pa.array(ngram_hashes))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        starts = np.flatnonzero((ngram_indices >= 0) & self._within_page)
        return starts, ngram_indices[starts]

    @property
    def _within_page(self) -> np.ndarray:
        return (
            self._pages[: len(self._run_hashes)]
            == self._pages[self._rules.run_words - 1 :]
        )

    @cached_property
    def _run_hashes(self) -> np.ndarray:
        """The hash of the n-gram starting at each word. Hashes are consistent across streams."""
        vocabulary = self._words.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
            self._words.indices.to_numpy()
        ]
        hashes = np.zeros(
            max(0, len(word_hashes) - self._rules.run_words + 1), np.uint64
        )
        for offset in range(self._rules.run_words):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        return hashes.view(np.int64)
