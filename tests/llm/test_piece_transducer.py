"""The transducer's unigram search against the SentencePiece library."""

import random

from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tracelens.llm.piece_transducer import BYTE, CONTROL, NORMAL, UNKNOWN, PieceTransducer


def small_unigram_model():
    """A made-up vocabulary of syllables with costs that have no ties."""
    model = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(6)
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)] + [(f"<0x{b:02X}>", 0, BYTE) for b in range(256)]
    syllables = ["▁", *"abcdé", "ab", "abc", "bc", "ca", "▁a", "▁ab", "dab", "cab", "▁cab", "aa", "aaa"]
    pieces += [(s, -rng.uniform(1, 9), NORMAL) for s in syllables]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    return model.SerializeToString()


def test_unigram_ids_equal_the_library():
    data = small_unigram_model()
    transducer, library = PieceTransducer(data), SentencePieceProcessor(model_proto=data)
    rng = random.Random(7)
    for text in ["", " ", "a", "日x", *["".join(rng.choices("aaabbccdé  x", k=rng.choice([3, 20, 200]))) for _ in range(200)]]:
        ids = transducer.encode(text).tolist()
        assert ids == library.encode(text) and transducer.decode(ids) == text


class CountedLookups(dict):
    """A dictionary that counts how often ``get`` is called."""

    lookups = 0

    def get(self, *key):
        self.lookups += 1
        return super().get(*key)


def test_merging_looks_only_at_joints_that_changed():
    transducer = PieceTransducer(small_unigram_model())
    transducer.costs = CountedLookups(transducer.costs)
    assert transducer.merged("ab" * 100) == ["ab"] * 100
    # One for each joint at first, and at most two for each of the 100 merges.
    assert transducer.costs.lookups <= 199 + 200
