"""Run a corpus job on a data folder and write the full result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from sirenlake.llm import (
    embeddings,
    language,
    lines,
    minhash,
    packing,
    passages,
    quality,
    sentence_pieces,
    urls,
)
from sirenlake.session import start_session

JOBS = {
    job.__name__: job
    for job in (
        language.document_languages,
        quality.document_quality,
        urls.page_verdicts,
        lines.repeated_lines,
        minhash.near_duplicate_documents,
        passages.repeated_passages,
        embeddings.near_duplicate_embeddings,
        sentence_pieces.document_pieces,
        packing.packed_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m sirenlake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
