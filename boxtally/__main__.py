"""Entry point for `python -m boxtally` and for spark-submit."""

from boxtally.cli import main

if __name__ == "__main__":
    main()
