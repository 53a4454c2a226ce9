"""Run a corpus job from the command line: ``python -m tillflow.llm JOB --data-dir FOLDER``."""

from tillflow.cli import main
from tillflow.llm import queries

if __name__ == "__main__":
    main(
        jobs={
            name.removeprefix("run_"): job
            for name, job in vars(queries).items()
            if name.startswith("run_")
        }
    )
