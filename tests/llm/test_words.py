import numpy as np
import pyarrow as pa

from storeloss.llm.arrays import Words


def test_last_word_ignores_buffer_bytes_past_end_of_text():
    # The invalid trailing bytes are synthetic and simulate unused buffer memory.
    buffers = [
        None,
        pa.py_buffer(np.int32([0, 10])),
        pa.py_buffer(b"two words \xff\xff\xff\xff"),
    ]
    words = Words.of(pa.Array.from_buffers(pa.string(), 1, buffers))
    assert words.vocabulary.take(words.codes).to_pylist() == ["two", "words"]
    assert words.counts.tolist() == [2]
