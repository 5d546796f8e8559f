"""Workers run the text operators without having the package."""

import os
import subprocess
import sys
import tempfile

CODE = """
import sys
sys.path.insert(0, {root!r})
from coldtrace.session import build_session
from coldtrace.llm import conversations, personal_data, phrases, secrets
spark = build_session("local[1]", shuffle_partitions=1, extra={{"spark.checkpoint.dir": {scratch!r}}})
missing = spark.range(1).mapInArrow(lambda batches: (b for b in batches if not __import__("importlib").util.find_spec("coldtrace")), "id long").count()
assert missing == 1
rows = spark.createDataFrame([(1, 0, "user", 'token = "0123456789abcdef01234567" now.')], "doc_id long, turn long, role string, text string")
assert secrets.tag_secrets(rows, secrets.fit_secret_chain(rows)).first().secrets
network = personal_data.train_network([], steps=2)
assert personal_data.tag_personal_data(rows, network).count() == 1
assert phrases.mine_phrases(rows, lang="role", least=1).count() > 0
assert conversations.repair_report(conversations.repair_conversations(rows, conv_id="doc_id")).first().audit == "KI"
print("done")
"""


def test_workers_need_no_installed_package():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    scratch = tempfile.mkdtemp(prefix="coldtrace-workers-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}  # only the driver's own path has the package
    run = subprocess.run([sys.executable, "-c", CODE.format(root=root, scratch=scratch)], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert run.stdout.strip().endswith("done"), run.stderr[-3000:]
