import numpy as np
import pytest

from tideline.llm import tokens
from tideline.llm.tokens import Encoder, tokenizer_file

# Made-up texts with odd white space, marks and special-token names.
TEXTS = [
    "", " ", "a", " a", "a ", "a  b", "a \n b\n\nc", "it's  John 's 12 345,67 !? ", "x y  z", "　 wide",
    "tab\t\tend\t", "<|endoftext|> mid <|endoftext|>", "É́cole  ÉCOLE ΣΑΣ σας", "a \x1cb\x1f c", "no​break ​ x",
    "\r\n mixed \r\nlines", "é ́x", "emoji 👍🏽 👍 end", "don't DON'T 'S", " \u0085   p", "word" * 500, "漢字 かな 漢字", "O'Neil's, 'tis. x.\nY,\n\nZ;\tw!? Straße.Ünder|x||y", "a.\n b.\n", "İI.ß", "a \x01 b \x01c",
]


@pytest.mark.parametrize("name,drops", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_same_ids_as_whole_text(name, drops):
    e = Encoder(tokenizer_file(name), drops)
    for _ in range(2):  # the second time from the kept words
        for t in [*TEXTS, " ".join(TEXTS), "\n".join(TEXTS)]:
            want = e.tokenizer.encode(t, add_special_tokens=False).ids
            assert np.frombuffer(e.encode(t), "<u4").tolist() == want, repr(t)


@pytest.mark.parametrize("name,drops", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_pieces_in_use_are_merged_once(name, drops, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 60)
    e = Encoder(tokenizer_file(name), drops)
    merged, learn = [], e._merged
    monkeypatch.setattr(e, "_merged", lambda pieces: learn(merged.extend(pieces) or merged[-len(pieces):] if pieces else []))
    for k in range(50):  # "the" comes back in every text, with new words that push others out
        text = f"the {'x' * k}q, the {'y' * k}q.\nIt's {k}  \t\n the\r\n({k}) É«é» – don't"
        assert np.frombuffer(e.encode(text), "<u4").tolist() == e.tokenizer.encode(text, add_special_tokens=False).ids
    assert merged.count("the" if drops else " the") == 1 and len(e.pieces) + len(e.older) <= 60
