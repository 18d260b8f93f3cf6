"""Entry point for running the corpus jobs with ``python -m barolake.llm``."""

from barolake.llm.cli import main

if __name__ == "__main__":
    main()
