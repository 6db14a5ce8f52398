"""Test the CLI against the sample corpus."""

import pyarrow.parquet as pq

from tillworks.llm.__main__ import main


def test_transcripts_without_quotes_match_original_turns(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillworks.llm.__main__.start_session", lambda _: spark)
    sf_dir = corpus_dir("sf0.001")

    main(
        [
            "conversation_transcripts",
            "--data",
            sf_dir,
            "--output",
            str(tmp_path / "chats"),
        ]
    )

    transcripts = pq.read_table(tmp_path / "chats").sort_by("conv_id").to_pylist()
    turns = pq.read_table(f"{sf_dir}/conversations.parquet").sort_by(
        [("conv_id", "ascending"), ("turn", "ascending")]
    )
    expected = "".join(
        f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
        for turn in turns.to_pylist()
    )
    assert "".join(transcript["text"] for transcript in transcripts) == expected
