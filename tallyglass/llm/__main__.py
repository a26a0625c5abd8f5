from tallyglass.catalog import discover_jobs
from tallyglass.cli import main
from tallyglass.llm import jobs

main(jobs=discover_jobs(jobs))
