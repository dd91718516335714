import itertools
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presence.llm.packing import default_tokenizer, fill_sequences, pack_documents
from presence.llm.pieces import read_definition, word_pieces
from presence.llm.token_counts import count_tokens

LIBRARY = Tokenizer.from_file(default_tokenizer())


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aA éÉß.,'s<|> \n\x1c\x85İΣ1½") | st.sampled_from(["<|endoftext|>a", "<|ENDOFTEXT|>", "I'LL x''s"]))
def test_ids_are_the_librarys(text):
    pieces = word_pieces(read_definition(default_tokenizer()))
    assert np.frombuffer(pieces.ids(text.encode()), "<u4").tolist() == ids(text)


def test_counts_are_the_librarys_however_few_words_are_sent(odd_docs):
    for frequent in (0, 3, 1000):
        got = count_tokens(odd_docs, default_tokenizer(), frequent).collect()
        want = [(r.doc_id, len((r.text or "").encode()), len(ids(r.text))) for r in odd_docs.collect()]
        assert sorted(map(tuple, got)) == sorted(want)
    assert count_tokens(odd_docs.limit(0), default_tokenizer()).count() == 0


def test_packing_round_trip(odd_docs):
    rows = pack_documents(odd_docs, default_tokenizer(), capacity=64).collect()
    texts = {r.doc_id: ids(r.text) + [0] for r in odd_docs.collect()}
    places = defaultdict(list)
    for r in rows:
        part = np.array(texts[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.start == 64 * r.piece and len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(texts[r.doc_id]) for r in odd_docs.collect())
    for parts in places.values():
        parts.sort()
        assert [p for p, _ in parts] == [0, *itertools.accumulate(n for _, n in parts[:-1])] and sum(parts[-1]) <= 64
    assert pack_documents(odd_docs.limit(0), default_tokenizer()).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=7))
def test_few_documents_need_few_sequences(lengths):
    def fewest(left, rooms):
        if not left:
            return len(rooms)
        n, rest = left[0], left[1:]
        options = [fewest(rest, [*rooms, 12 - n])]
        options += [fewest(rest, [*rooms[:i], r - n, *rooms[i + 1:]]) for i, r in enumerate(rooms) if r >= n]
        return min(options)

    runs = fill_sequences(np.bincount(lengths, minlength=13), 12)
    assert sorted(n for r in runs for n in r.filling * r.times) == sorted(lengths)
    assert all(sum(r.filling) <= 12 for r in runs)
    assert sum(r.times for r in runs) == fewest(lengths, [])


def test_first_full_sequence_is_given_up_for_fewer():
    lengths = [60, 53, 44, 37, 30, 26, 25, 15, 10]
    runs = fill_sequences(np.bincount(lengths, minlength=101), 100)
    assert sorted(n for r in runs for n in r.filling * r.times) == sorted(lengths)
    assert sum(r.times for r in runs) == 3 and all(sum(r.filling) <= 100 for r in runs)
