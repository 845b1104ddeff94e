"""Run a corpus job from the command line: ``python -m scoreframe.llm JOB --data DIR --out DIR``."""

from scoreframe import cli
from scoreframe.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.get_module_jobs(jobs))
