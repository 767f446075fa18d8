"""Entry point for `python -m depositlens` and spark-submit."""

from depositlens.cli import main

if __name__ == "__main__":
    main()
