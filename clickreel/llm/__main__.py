"""Entry point for ``python -m clickreel.llm`` and spark-submit."""

from clickreel.llm.cli import main

if __name__ == "__main__":
    main()
