"""Run one corpus job from the command line."""

from tallyhouse.cli import main
from tallyhouse.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
