"""Entry point for running the corpus jobs with ``python -m skyledger.llm`` or spark-submit."""

from skyledger.llm.cli import main

main()
