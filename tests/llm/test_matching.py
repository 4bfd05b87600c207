"""The parts of the text operators that work on plain values, against brute force."""

from __future__ import annotations

import io
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pytest

from eduweave.llm import packing, passages, suffix_sort, warc_zip
from eduweave.llm.simhash import bit_masks


def repeated(sequences, copies, window):
    """Which windows occur at two places or more, by counting them all."""
    times = Counter()
    for sequence, n in zip(sequences, copies):
        for i in range(len(sequence) - window + 1):
            times[tuple(sequence[i:i + window])] += n
    return [[times[tuple(s[i:i + window])] > 1 for i in range(len(s) - window + 1)] for s in sequences]


@pytest.mark.parametrize("seed", range(20))
def test_matchers_find_what_counting_finds(seed):
    rng = random.Random(seed)
    pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(8, 60))) for _ in range(12)]
    copies = [rng.choice([1, 1, 1, 3]) for _ in pieces]
    found = suffix_sort.repeated_windows(pieces, copies, 8)
    assert [flags.tolist() for flags in found] == repeated(pieces, copies, 8)
    words = [b" ".join(bytes([c]) for c in piece) for piece in pieces]
    found = passages.repeated_windows(words, copies, 8)
    assert [flags.tolist() for flags in found] == repeated(pieces, copies, 8)


def test_blind_trie_orders_suffixes():
    data = b"banana-bandana-banana-band"
    places = list(range(len(data) - 4))
    trie = suffix_sort.BlindTrie(data, 4)
    for place in places:
        trie.add(place)
    leaves = list(trie.leaves())
    strings = [data[leaf[0]:leaf[0] + 4] for leaf in leaves]
    assert strings == sorted(set(data[i:i + 4] for i in places))
    assert sorted(sum(leaves, [])) == places


def test_close_values_share_a_mask():
    rng = random.Random(1)
    masks = bit_masks(0, 3)
    for _ in range(300):
        apart = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not apart & mask for mask in masks)


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_plan_equals_placing_one_by_one(seed):
    rng = random.Random(seed)
    counts = Counter(rng.randint(1, 40) for _ in range(300))
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(40 - length)
    used, places = Counter(), set()
    for place in packing.best_fit_plan(counts, 40):
        for i in range(place.n):
            at = place.first + i // place.per, place.offset + i % place.per * place.length
            taken = {(at[0], at[1] + k) for k in range(place.length)}
            assert not taken & places and at[1] + place.length <= 40
            places |= taken
            used[place.length] += 1
    assert used == counts
    assert len({sequence for sequence, _ in places}) == len(rooms)


def test_tokens_equal_the_tokenizer_file_and_pieces_join(capacity=8):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        own = packing.byte_level_encoding(file.read())
    other = Tokenizer.from_file(path)
    for text in ["", " ", "it's  12 o'clock\n\n now ", "Ünï 東京 ​!?", "a" * 3000, "x<|endoftext|>y", "\t \r\n "]:
        ids = own.encode_to_numpy(text, allowed_special="all")
        assert ids.tolist() == other.encode(text, add_special_tokens=False).ids
        pieces = packing.cut_pieces(np.append(ids, np.uint32(0)), capacity, True)
        assert np.concatenate([piece[4] for piece in pieces]).tolist() == [*ids.tolist(), 0]
        assert all(piece[2] == capacity for piece in pieces[1:])


def test_pieces_are_numbered_by_length_across_batches():
    seen = [0] * 6
    assert packing.numbered([3, 5, 3], seen) == [0, 0, 1] and packing.numbered([5, 3, 1], seen) == [1, 2, 0]


def test_zip_members_are_found_with_64_bit_fields():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open("large", "w", force_zip64=True) as member:
            member.write(b"records")
        package.writestr("packed", b"x" * 99, compress_type=zipfile.ZIP_DEFLATED)
        package.comment = b"a note"
    found = warc_zip.members(file)
    assert set(found) == {"large"}
    start, size = found["large"]
    assert file.getvalue()[start:start + size] == b"records"
