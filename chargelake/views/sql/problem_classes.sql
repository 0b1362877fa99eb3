-- uses: problem_texts as id_labels, symptom_classes
SELECT id, class AS problem_class FROM symptom_classes
