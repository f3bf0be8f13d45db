"""License rules on quoted license text."""

from isotherm.llm import licenses

MIT = """The MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_rules(spark):
    docs = [(1, "some | table\nReleased under the MIT License.\nmore"), (2, MIT), (3, None), (4, ""),
            (5, "About a license. Nothing known."), (6, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."),
            (7, "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
            (8, ". ".join(["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
                           *[licenses.SENTENCES[k][0] for k in ("bsd-source", "bsd-binary", "bsd-as-is")]]) + ".")]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, licenses string")
    found = licenses.find_licenses(df)
    got = {r.doc_id: r.licenses for r in found.collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "CC-BY-NC-4.0"], 7: [], 8: ["BSD-2-Clause"]}
    assert "Python" not in found._jdf.queryExecution().toString()
