from tests.llm.made_up import empty
