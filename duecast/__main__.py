"""Entry point for `python -m duecast` and for spark-submit."""

from duecast.cli import main

if __name__ == "__main__":
    main()
