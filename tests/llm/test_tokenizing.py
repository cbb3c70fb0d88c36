import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm.tokenizing import Encoder, tokenizer_path

EDGE_CASE_STRINGS = [
    *" \t\n\r\v\x1c\x7f\x85\xa0   　.,'aZ7é́Σ字😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "space in front"]
)
def encoders(request):
    if request.param.endswith(".json"):
        tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    else:
        # This tokenizer prepends a space to every input, so texts must not be split into fragments.
        config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
        config["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_json = json.dumps(config)
    return Encoder(tokenizer_json, end_id=7, memo_bytes=2000), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8"),
            max_size=40,
        ).map("".join),
        min_size=1,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids = encoder.encode(pa.array(["not part of the slice", *texts])[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids.values, ids.bounds[1:-1])
    ] == expected
