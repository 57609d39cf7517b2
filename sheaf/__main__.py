"""List the command-line jobs: ``python -m sheaf``."""

JOBS = [
    ("sheaf.plans.baskets", "mine baskets of invoice lines: itemsets, rules, basket completion"),
    ("sheaf.plans.classifier", "classifier sweep on clinical measurements, ranked by held-out AUC"),
    ("sheaf.plans.recommender", "ALS recommender: summary, hold-out RMSE, rescoring, top-100 lists"),
    ("sheaf.plans.customers", "customer scores by recency, frequency and spend"),
    ("sheaf.plans.posts", "post activity report: top languages, devices and authors"),
    ("sheaf.plans.lines", "integer, tally and word statistics of text-line tables"),
    ("sheaf.plans.ingest", "typed tables from CSV, JSON Lines and '::' text exports"),
    ("sheaf.plans.feed", "feed streams: collect until a quota, train text clusters, filter live"),
]


def main() -> None:
    width = max(len(m) for m, _ in JOBS)
    for module, what in JOBS:
        print(f"python -m {module.ljust(width)}  {what}")


if __name__ == "__main__":
    main()
