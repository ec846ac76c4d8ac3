import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farebox.llm.tokens import encoder, word_ids, word_tokenizer

ODD = [
    None, "", " ", "a.|b|. c|> d's it's. x!!! Y***.", "It's a TEST. don't,stop...", "a\x1cb", "é é. Ω Σας İstanbul", "x y z\u0085w",
    "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>.", "12345, 3.14 ½ ². 7.", "naïve,, ß. ŉ ſ µ ª × ÷. É. À×.", "́ . ‍ 漢字，仮名。", "A" * 5000,
    "…. x…. é́. é, —.", "!!! !a ,b", "a",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_whole_text_encoding(documents, odd, name):
    texts = ODD + pq.read_table(os.path.join(odd, "documents.parquet"))["text"].to_pylist()[:400]
    path = os.path.join(os.path.dirname(word_tokenizer()), name)
    words, plain = word_ids(documents(*texts).repartition(3), path), Tokenizer.from_file(path)
    assert encoder(path).by_word == name.startswith("word")
    import pyarrow as pa

    ids, sizes = words.encode(pa.array(texts))
    for text, part in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert part.tolist() == plain.encode(text or "", add_special_tokens=False).ids, (text or "")[:80]
