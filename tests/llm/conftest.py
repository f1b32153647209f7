import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import fetching
from holdfast.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from holdfast.llm.tokenizing import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since per-task Python overhead dominates on small inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(params=[fetching.MAX_FILTER_WORDS, 1], ids=["roomy", "overfull"])
def either_filter(request, monkeypatch):
    """Run a test with default Bloom filters and with saturated ones that pass nearly every row."""
    monkeypatch.setattr(fetching, "MAX_FILTER_WORDS", request.param)


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 corpus tables plus edge-case texts and duplicate pages."""
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate(EDGE_CASE_TEXTS * 2, start=-100))
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": [
            {"page_id": page_id, "url": text, "html": text}
            for page_id, text in edge_cases
        ],
        "embeddings": [{"vec_id": -20}, {"vec_id": -40, "embedding": [0.0] * 64}],
        "labels": [{"doc_id": -1}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, data_dir / f"{name}.parquet")
    ids = pq.read_table(data_dir / "documents.parquet")["doc_id"].to_pylist()
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "held_out": held_out}), data_dir / "folds.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, dict]:
    """Return the documents in `corpus_dir`, keyed by `doc_id`."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)
