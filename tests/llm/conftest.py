import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plans of a test's Parquet writes and a given DataFrame as one string."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    def get_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_plans
