from shopmart import cli
from shopmart.llm import jobs

if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=cli.discover_jobs(jobs)))
