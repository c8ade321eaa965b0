FROM ($final_fact)
