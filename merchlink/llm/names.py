"""Given names by script and gender, which tell names of persons from other capitalised words.

Left out are names that more often begin something else when a capitalised word follows, such
as May, Will, Paris or Victoria; persons of these names are found after a title.
"""

KNOWN_GIVEN_NAMES = {
    ("latin", "f"): frozenset("""
        Abigail Ada Adele Adriana Agata Agnes Agnieszka Aisha Aleksandra Alejandra Alessandra Alessia Alexandra Alexis Alice Alicia Alina
        Aline Alison Allison Alma Amalia Amanda Amber Amelia Amelie Amélie Amina Amy Ana Anastasia Andrea Angela Angelica Angelika Angelina
        Anita Anja Anke Ann Anna Annabelle Anne Anneliese Annette Annie Annika Antje Antoinette Antonella Antonia Anya Ariana Arlene Ashley Astrid
        Audrey Aurélie Aurora Ava Ayesha Barbara Beata Beate Beatrice Beatriz Béatrice Becky Belinda Bernadette Bernice Beth Bethany Betty
        Beverly Bianca Birgit Blanca Bonnie Brenda Brianna Bridget Brigitte Brittany Brooke Camila Camilla Camille Candice Carina Carla Carmen
        Carol Carole Caroline Carolyn Carrie Cassandra Catalina Catherine Cathy Cecilia Cécile Celeste Celia Céline Chantal Charlene Charlotte Cheryl
        Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara Clarissa Claudia Colette Colleen Concepción Connie Constance
        Cora Corinna Corinne Cornelia Courtney Cristina Crystal Cynthia Dagmar Daniela Danielle Daphne Darlene Dawn Deborah Debra Deirdre Delia Delphine
        Denise Diana Diane Dolores Dominique Donna Dora Doreen Doris Dorothea Dorothy Edith Edna Eileen Elaine Eleanor Elena Eleonora Elisa
        Elisabeth Élisabeth Elise Élise Eliza Elizabeth Elke Ella Ellen Elodie Élodie Elsa Elvira Emilia Emilie Émilie Emily Emma Erica Erika Erin
        Esmeralda Esperanza Estelle Esther Ethel Eugenia Eva Evelyn Fatima Fatma Federica Felicia Fernanda Fiona Franca Frances Francesca Françoise
        Franziska Frida Frieda Gabriela Gabriele Gabrielle Geneviève Georgina Geraldine Gertrud Gertrude Gina Giovanna Gisela Giulia Gladys Gloria
        Greta Gretchen Guadalupe Gudrun Gwendolyn Hanna Hannah Hannelore Harriet Hazel Heather Heidi Heike Helen Helena Helene Hélène Helga Henrietta
        Hilary Hilda Hildegard Ida Ilona Ilse Imogen Ines Inés Inès Inga Inge Ingeborg Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Isla Ivana
        Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine Jean Jeanette Jeanne Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn
        Johanna Josefina Josephine Joyce Juana Juanita Judith Judy Julia Juliana Julie Juliet Juliette Justine Jutta Karen Karin Karina Karla Karolina
        Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kim Kimberly Kirsten Klara Kristen Kristin Kristina
        Larissa Laura Lauren Laurence Layla Lea Léa Leah Leila Lena Leonie Leonor Leslie Leticia Lidia Liliana Lillian Linda Lindsay Lisa Lise Liselotte
        Livia Lois Lola Lorena Lorraine Louise Lourdes Lucia Lucía Lucie Lucille Lucinda Lucy Luisa Luise Lydia Lynn Mabel Madeleine Madeline
        Magdalena Maggie Maja Malgorzata Małgorzata Mandy Manon Manuela Marcela Marcia Margaret Margarita Margherita Margot Marguerite Maria María Mariana
        Marianne Marie Marina Marion Marisa Marisol Marjorie Marlene Marta Martha Martina Martine Mary Mathilde Matilda Maureen Maya Megan Melanie Mélanie
        Melinda Melissa Mercedes Meredith Mia Michaela Michele Michelle Mildred Mireille Miriam Molly Mona Monica Mónica Monika Monique Muriel Myriam
        Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noémie Nora Norma Odette Olga Olivia Olivia Ottilie Pamela Paola Patricia
        Paula Paulette Pauline Peggy Penelope Petra Phyllis Pia Pilar Priscilla Priya Rachel Raquel Rebecca Regina Renata Renate Renée Rhonda Rita Roberta
        Rocío Romy Rosa Rosalie Rosalind Rosemarie Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Saskia Sheila Shannon Sharon
        Shirley Sibylle Sigrid Silke Silvia Simona Simone Sofia Sofía Solange Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Susan
        Susana Susanna Susanne Suzanne Svenja Svetlana Sylvia Sylvie Tamara Tania Tanja Tanya Tara Tatiana Teresa Thelma Theresa Therese Thérèse Tiffany Tina
        Tracy Trudy Ulrike Ursula Uta Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Veronica Verónica Veronika Véronique Vicky Viktoria Viola
        Violeta Virginie Vivian Viviana Viviane Wanda Wendy Wilhelmina Wilma Ximena Yasmin Yolanda Yvette Yvonne Zoe Zoé""".split()),
    ("latin", "m"): frozenset("""
        Aaron Abdul Abdullah Abel Abraham Achim Adam Adolfo Adrian Adrián Adrien Ahmed Ahmad Alain Alan Albert Alberto Albrecht Aldo Alejandro
        Aleksander Alessandro Alex Alexander Alexandre Alexei Alexis Alfonso Alfred Alfredo Ali Allan Allen Álvaro Amir Anders André Andre Andreas Andreu Andrés
        Andrew Andrzej Andy Ángel Angelo Anthony Antoine Anton Antonio António Ansgar Armando Armin Arnaud Arne Arnold Arthur Arturo Arvind Augustin Axel
        Baptiste Barry Bartholomew Bastian Bastien Ben Benedict Benedikt Benjamin Benjamín Benoît Bernard Bernardo Bernd Bernhard Bert Björn Bob Boris
        Bradley Brandon Brendan Brian Bruce Bruno Bryan Burkhard Byron Calvin Cameron Carl Carlo Carlos Carsten Cédric Cesar César Charles Charlie
        Christoph Christophe Christopher Claude Claudio Claus Clemens Clément Clifford Clive Colin Conrad Cornelius Craig Cristian Curtis Cyril Damian Damien Dan
        Daniel Daniele Danny Dario Darren David Davide Dean Dennis Derek Detlef Diego Dieter Dietmar Dietrich Dimitri Dirk Dmitri Domingo Dominic Dominik
        Donald Douglas Duncan Dylan Eberhard Eckhard Edgar Edmund Eduard Eduardo Edward Edwin Egon Elias Elijah Elliot Emanuel Emil Émile Emilio Emmanuel Emmett Enrico
        Enrique Eric Éric Erich Erik Ernest Ernesto Ernst Erwin Esteban Étienne Etienne Ethan Eugene Eugène Evan Fabian Fabien Fabio Fabrice Federico Felipe Felix Félix
        Ferdinand Fernando Filip Filippo Florian Floyd Francesco Francis Francisco Franck François Frank Frantz Franz Fred Frédéric Frederick Friedrich Fritz
        Gabriel Gareth Gary Gaston Gavin Geoffrey Georg George Georges Gerald Gérard Gerard Gerardo Gerd Gerhard Gernot Giacomo Gilbert Gilberto Gilles Giorgio
        Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor Gregorio Gregory Grégoire Guido Guillaume Guillermo Günter Günther Gunther Gustav Gustavo Guy
        Hannes Hans Harald Harold Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann
        Herman Holger Horst Howard Hubert Hugh Hugo Humberto Ian Ibrahim Ignacio Igor Ingo Isaac Isaak Ismael Ivan Iván Jack Jacek Jacob Jacques Jaime Jake Jakob Jakub James
        Jamie Jan Janusz Jared Jason Javier Jay Jeff Jeffrey Jens Jeremy Jérémy Jerome Jérôme Jerry Jesse Jim Jimmy Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John
        Johnny Jon Jonas Jonathan Jorge Jörg José Jose Josef Joseph Joshua Josué Juan Jules Julian Julián Julien Julio Jürgen Jurgen Justin Kai Karl Karsten Keith Kenneth
        Kevin Klaus Knut Konrad Konstantin Krzysztof Kurt Kyle Lars Laurent Lawrence Lee Leo León Leonard Leonardo Leopold Leroy Liam Lionel Lloyd Loïc Lorenz Lorenzo Lothar
        Lou Louis Luc Luca Lucas Lucien Ludovic Ludwig Luigi Luis Luís Lukas Luke Łukasz Lutz Magnus Malcolm Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Marek
        Mario Marius Mark Marko Markus Martin Martín Marvin Mateo Mathias Mathieu Mats Matteo Matthew Matthias Matthieu Maurice Mauricio Maurizio Max Maxime Maximilian
        Mehmet Melvin Michael Michał Michel Miguel Mike Mikhail Milan Mirko Mohamed Mohammad Mohammed Moritz Muhammad Murat Mustafa Nathan Nathaniel Neil Nicholas Nicola Nicolas
        Nicolás Niels Nigel Niklas Nikolai Nils Noah Noel Noël Norbert Norman Olaf Oleg Oliver Olivier Omar Orlando Oscar Óscar Oskar Oswald Otto Owen Pablo Paolo Pascal
        Patrice Patrick Patrik Paul Paulo Pavel Pawel Paweł Pedro Percy Pete Peter Phil Philip Philipp Philippe Phillip Pierre Pietro Piotr Quentin Rafael Rainer Raj Ralf Ralph
        Ramón Ramon Randall Randy Raoul Raphael Raphaël Raúl Raymond Reginald Reiner Reinhard Reinhold Rémi Rémy René Rene Ricardo Riccardo Richard Rick Rob Robert
        Roberto Robin Rodney Rodolfo Rodrigo Roger Roland Rolf Roman Romain Ronald Ronny Ross Roy Ruben Rubén Rudi Rudolf Rudolph Rüdiger Rupert Russell Ryan Salvador Salvatore
        Sam Samuel Santino Scott Sean Sébastien Sebastian Sebastián Serge Sergei Sergio Seth Shane Shaun Sidney Siegfried Silvio Simon Stanislav Stanislaw Stanley Stefan
        Stefano Steffen Stephan Stéphane Stephen Steve Steven Stewart Stuart Sven Sylvain Tadeusz Ted Terence Terry Thaddeus Theo Theodor Theodore Thibault Thierry Thomas
        Thorsten Tim Timo Timothy Tobias Todd Tom Tomás Tomas Tomasz Tommy Tony Torsten Travis Trevor Tristan Tyler Udo Ulf Ulrich Umberto Uwe Valentin Vicente
        Victor Víctor Vincent Vincenzo Viktor Vladimir Volker Walter Warren Wayne Werner Wesley Wilfried Wilhelm William Willi Willy Winfried Wojciech Wolfgang Xavier
        Yannick Yann Yves Yusuf Zachary""".split()),
    ("cyrillic", "f"): frozenset("""
        Агата Аделина Алевтина Александра Алина Алиса Алла Алёна Альбина Анастасия Ангелина Анжела Анна Антонина Арина Валентина Валерия Варвара Василиса
        Вера Вероника Виктория Виолетта Галина Дарья Диана Евгения Евдокия Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Ксения Лариса
        Лидия Лилия Людмила Маргарита Марина Мария Марья Милана Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана Снежана София Софья
        Таисия Тамара Татьяна Ульяна Фаина Эльвира Эмма Юлия Яна""".split()),
    ("cyrillic", "m"): frozenset("""
        Адам Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артем Артур Афанасий Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
        Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Давид Даниил Данила Денис Дмитрий Евгений Егор Иван Игорь Илья Иосиф Кирилл
        Константин Лев Леонид Лука Максим Марат Марк Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман Ростислав Руслан Савелий Святослав Семён Семен Сергей
        Станислав Степан Тарас Тимофей Тимур Фёдор Федор Филипп Эдуард Эмиль Юрий Яков Ярослав""".split()),
    ("greek", "f"): frozenset("""
        Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Σοφία
        Χριστίνα""".split()),
    ("greek", "m"): frozenset("""
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ιωάννης Κώστας Κωνσταντίνος Μιχάλης Νίκος
        Νικόλαος Παναγιώτης Σπύρος Χρήστος""".split()),
}
